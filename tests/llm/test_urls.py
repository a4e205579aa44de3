"""Test URL verdicts against SQL and brute-force references, and Bloom filter error rates."""

import random
import re
import string
from urllib.parse import unquote

import duckdb
import pytest
from pyspark.sql.functions import array, col, count_if, expr, format_string, size

from erario.llm import queries, queries_sql
from erario.llm.bloom import BlockedBloomFilter
from erario.llm.urls import canonical_path, filter_urls
from tests.llm.corpora import sort_rows, read_corpus_rows, write_corpus

RULES_SCHEMA = "host string, path string, verdict string"
EXPECTED_URL_RESULTS = {
    None: ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://WWW.Example.ORG/es/x?y#z": (
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://example.org/en/17": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?/es/": ("example.org", "", None, "allow"),
    "://com/de/a://b/\nc": ("com", "/de/a://b/\nc", "com/de/", "block"),
    "x://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
    "http://me@example.com.:80//./de/": (
        "me@example.com.:80",
        "//./de/",
        None,
        "block",
    ),
    "http://a.%43om/%64e/": ("a.%43om", "/%64e/", None, "block"),
    "http://a.com/x/%2E./../de/": ("a.com", "/x/%2E./../de/", None, "block"),
    "http://a.com/de%2F%zz%": ("a.com", "/de%2F%zz%", None, "allow"),
    "http://"
    + "a." * 20_000
    + "com/de/": ("a." * 20_000 + "com", "/de/", "com/de/", "block"),
}


def test_verdicts_for_edge_case_urls(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, pages=[(i, url, None) for i, url in enumerate(EXPECTED_URL_RESULTS)]
    )
    actual = queries.page_verdicts(spark, corpus_dir).orderBy("page_id").collect()
    assert [row[1:] for row in actual] == list(EXPECTED_URL_RESULTS.values())


def test_verdicts_match_sql(spark, tmp_path, larger_sample_dir):
    pages = (
        read_corpus_rows(larger_sample_dir, "pages")
        + [(None, url, None) for url in EXPECTED_URL_RESULTS] * 2
    )
    corpus_dir = write_corpus(tmp_path, pages=pages)
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW pages AS FROM '{corpus_dir}/pages.parquet'")
    expected = conn.sql(queries_sql.PAGE_VERDICTS_SQL).fetchall()
    assert sort_rows(queries.page_verdicts(spark, corpus_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("filter_bytes", [64, 1 << 20])
def test_large_rule_set_matches_brute_force_regardless_of_bloom_saturation(
    spark, filter_bytes
):
    rng = random.Random(6)

    def generate_host_and_path(num_labels, path_length):
        host = ".".join(rng.choices("abcdef", k=num_labels))
        return host, "/" + "".join(rng.choices("xyz", k=path_length))

    rules = [
        (
            *generate_host_and_path(rng.randint(2, 4), rng.randint(1, 3)),
            rng.choice(["allow", "block"]),
        )
        for _ in range(600)
    ]
    pages = [
        generate_host_and_path(rng.randint(1, 5), rng.randint(0, 4)) for _ in range(500)
    ]

    def reference_verdict(host, path):
        matching_rules = [
            (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return host, path, rule, verdict

    pages_df = spark.createDataFrame(
        [(f"http://{host}{path}",) for host, path in pages], "url string"
    )
    rules_df = spark.createDataFrame(rules, RULES_SCHEMA)
    result_df = filter_urls(
        pages_df, rules_df, default="block", filter_bytes=filter_bytes
    ).drop("url")
    assert sort_rows(result_df.collect()) == sort_rows(
        reference_verdict(*page) for page in pages
    )


def test_canonical_paths_match_reference_implementation(spark):
    def decode_unreserved(match):
        decoded = unquote(match[0])
        return (
            decoded
            if decoded in string.ascii_letters + string.digits + "-._~"
            else match[0]
        )

    def normalize_path(path):
        segments = re.sub("%[0-9a-fA-F]{2}", decode_unreserved, path).split("/")
        stack = []
        for segment in segments:
            if segment == "..":
                del stack[-1:]
            elif segment not in ("", "."):
                stack.append(segment)
        return "/" + "/".join(stack + [""] * (segments[-1] in ("", ".", "..")))

    rng = random.Random(8)
    tokens = [
        "/",
        "/",
        "/",
        ".",
        "..",
        "a",
        "é",
        "+",
        "%",
        "%2e",
        "%2F",
        "%41",
        "%25",
        "\n",
    ]
    paths = {"".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(3000)}
    paths |= {f"/%{code:02x}" for code in range(256)} | {"/a" * 20_000 + "/.." * 19_999}
    paths_df = spark.createDataFrame([(path,) for path in paths], "path string")
    result_df = paths_df.select("path", canonical_path(col("path")))
    assert dict(result_df.collect()) == {path: normalize_path(path) for path in paths}


def test_handles_incomplete_and_invalid_rules(spark):
    pages_df = spark.createDataFrame(
        [("http://a.net",), ("http://b.net/x/1",), (None,)], "url string"
    )

    def get_verdicts(rules):
        result_df = filter_urls(
            pages_df, spark.createDataFrame(rules, RULES_SCHEMA)
        ).orderBy("url")
        return [(row.rule, row.verdict) for row in result_df.collect()]

    assert get_verdicts([]) == [(None, "allow")] * 3
    rules = [
        ("A.net", None, "block"),
        ("b.net", "x/", "block"),
        (None, "", "block"),
        ("", "", "block"),
    ]
    assert get_verdicts(rules) == [
        (None, "allow"),
        ("a.net", "block"),
        ("b.net/x/", "block"),
    ]
    assert get_verdicts([("b.net", "/%78/", "block")])[2] == ("b.net/x/", "block")
    with pytest.raises(Exception, match="must allow or block"):
        get_verdicts([("a.net", "/", "deny")])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).withColumn("key", format_string("host%d/", "id"))
    bloom_filter = BlockedBloomFilter.build(keys_df.filter("id < 10000"), "key")
    hits_df = bloom_filter.with_possible_hits(keys_df, "hits", array("key")).filter(
        size("hits") > 0
    )
    true_positives, false_positives = hits_df.agg(
        *[count_if(expr(f"id {op} 10000")) for op in ("<", ">=")]
    ).first()
    assert true_positives == 10_000 and false_positives < 150
