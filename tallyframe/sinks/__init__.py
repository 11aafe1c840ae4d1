"""Writers for dated reports, report workbooks and folders of files."""
