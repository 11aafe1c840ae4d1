"""Tests for boilerplate line removal against a pure-Python reference implementation."""

import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col

from tallyframe.llm import queries
from tallyframe.llm.line_dedup import drop_boilerplate_lines
from tallyframe.llm.pages import WHITE_SPACE, extract_host, extract_visible_text
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import with_clashing_columns

RESULT_COLUMNS = ["host", "text", "n_lines", "n_dropped"]


def create_pages_df(spark, rows):
    return with_clashing_columns(create_df(spark, "host string, text string", rows))


def brute_force(rows: list[tuple], max_ratio: float, min_pages: int) -> list[tuple]:
    split_pages = [
        (host, [] if text is None else text.split("\n")) for host, text in rows
    ]
    pages_per_host = Counter(host for host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for host, lines in split_pages
        for line in {line.strip(WHITE_SPACE) for line in lines}
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if all(key) and min_pages <= count > max_ratio * pages_per_host[key[0]]
    }
    result = []
    for host, lines in split_pages:
        retained_lines = [
            line for line in lines if (host, line.strip(WHITE_SPACE)) not in boilerplate
        ]
        result.append(
            (
                host,
                "\n".join(retained_lines) if lines else None,
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def test_drops_only_lines_above_max_ratio_per_host(spark):
    rows = [
        ("a", "menu\nhalf\n\n menu\r"),
        ("a", "menu\nhalf\n"),
        ("a", "menu\nx\nx\nx\n"),
        ("a", None),
        ("b", "menu"),
    ]
    expected = [("a", "half\n", 4, 2), ("a", "half\n", 3, 1), ("a", "x\nx\nx\n", 5, 1)]
    expected += [("a", None, 0, 0), ("b", "menu", 1, 0)]
    pages_df = create_pages_df(spark, rows)
    result_df = drop_boilerplate_lines(
        pages_df, col("host"), max_ratio=0.5, min_pages=2
    )
    assert result_df.columns == [*pages_df.columns, "n_lines", "n_dropped"]
    assert_same_rows(result_df.select(RESULT_COLUMNS), expected)


def test_matches_brute_force_with_edge_cases_and_skewed_hosts(spark, either_path):
    rng = Random(0)
    hosts = rng.choices(["busy", "calm", "tiny", "", None], [20, 8, 1, 3, 8], k=400)
    rows = [
        (host, "\n".join(f"line {int(rng.paretovariate(0.6))}" for _ in range(8)))
        for host in hosts
    ]
    long_text = "\n".join(map(str, range(30_000)))
    rows += [
        ("busy", None),
        ("busy", ""),
        ("busy", "\n\n"),
        *[("long", long_text)] * 3,
        ("long", f"own\n{long_text}\nend"),
    ]
    result_df = drop_boilerplate_lines(
        create_pages_df(spark, rows), col("host"), max_ratio=0.125, min_pages=3
    )
    assert_same_rows(result_df.select(RESULT_COLUMNS), brute_force(rows, 0.125, 3))


def test_duplicate_pages_counted_once_do_not_affect_boilerplate_detection(
    spark, either_path
):
    rows = [
        *[("a", "story\nits end")] * 40,
        ("a", " story\r\n\nits end"),
        ("a", None),
        ("a", ""),
    ]
    rows += [("a", f"menu\n{page}") for page in range(4)]
    result_df = drop_boilerplate_lines(
        create_pages_df(spark, rows), col("host"), 0.5, 2, copies_count_once=True
    )
    assert_same_rows(
        result_df.select("text"),
        [(text and text.removeprefix("menu\n"),) for _, text in rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_boilerplate_lines(create_pages_df(spark, []), col("host")).collect() == []
    )


def test_extracts_host_and_visible_text(spark):
    html = '<title>T</title><script>a="</p>"</script><!-- <p>no --><P id=x> 1 < 2 <b>&amp;lt;</b> &gt;<br/>end<!-- open'
    rows = [
        ("HTTPS://me@Www.Example.org:8080/a?b", html),
        ("//[::1]/", ""),
        ("no url", None),
        (None, "plain"),
    ]
    result_df = create_df(spark, "url string, html string", rows).select(
        extract_host(col("url")), extract_visible_text(col("html"))
    )
    expected = [
        ("www.example.org", "T\n1 < 2 &lt; >\nend"),
        ("[::1]", ""),
        (None, None),
        (None, "plain"),
    ]
    assert_same_rows(result_df, expected)


def test_matches_brute_force_on_sample_data_without_python_udfs(spark, large_dir):
    result_df = queries.pages_without_boilerplate(spark, large_dir)
    texts_df = queries.read_table(spark, large_dir, "pages").select(
        extract_host(col("url")), extract_visible_text(col("html"))
    )
    expected = brute_force(texts_df.collect(), 0.02, 5)
    assert any(n_dropped for *_, n_dropped in expected)
    assert_same_rows(result_df.select(RESULT_COLUMNS), expected)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
