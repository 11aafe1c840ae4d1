"""DataFrame-to-DataFrame transformations.

Operators do not reference input or output paths. Some trigger Spark jobs eagerly, to detect hot keys or to
materialize a reused intermediate result; see `tallyframe.storage.workspace` for how long such results are retained.
"""
