"""Compare URL rule matching with a brute-force check of every rule. All URLs are synthetic."""

import random

import pyarrow.parquet as pq

from playledger.llm import queries
from playledger.llm.urls import apply_url_rules
from playledger.schemas import TEXT, build_schema
from tests.llm.brute_force import url_verdict
from tests.support import make_df, rows, shuffles
from tests.test_scaling import CLUSTER_LIKE_CONF

RULE = build_schema(host=TEXT, path=TEXT, verdict=TEXT)


def make_urls_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], build_schema(url=TEXT))


def test_production_rule_verdicts_match_brute_force(spark, folder):
    rules = rows(spark.sql(queries.URL_RULES))
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    expected = sorted(
        (page["page_id"], *url_verdict(page["url"], rules)) for page in pages
    )
    assert rows(queries.url_verdicts(spark, folder)) == expected


def test_deeply_nested_tied_and_duplicate_rules(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, max_depth))
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randrange(max_depth))
        )

    rules = [
        (*generate_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = sorted(
        f"https://{host}{path}"
        for host, path in (generate_host_and_path(6) for _ in range(1_500))
    )
    verdicts_df = apply_url_rules(
        make_urls_df(spark, urls), make_df(spark, rules, RULE), default="block"
    )
    assert rows(verdicts_df) == [
        (url, *url_verdict(url, rules, "block")) for url in urls
    ]


def test_incomplete_rules(spark):
    rules = [(None, "/", "block"), ("A.org", None, "block"), ("b.org", "/", None)]
    rules += [("b.org", "/?b", "block"), ("b.org/", "", "block")]
    verdicts_df = apply_url_rules(
        make_urls_df(spark, ["x://a.org", "x://b.org/?b"]), make_df(spark, rules, RULE)
    )
    assert rows(verdicts_df, "host", "rule", "verdict") == [
        ("a.org", "a.org", "block"),
        ("b.org", None, "allow"),
    ]


def test_hot_host_is_distributed_across_tasks(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    pages_df = spark.range(8_000).selectExpr(
        "concat('http://hot.net/', if(id % 3 = 0, 0, id)) AS url"
    )
    with shuffles(spark) as stages:
        verdicts = rows(
            apply_url_rules(pages_df, spark.sql(queries.URL_RULES)), "verdict"
        )
    assert verdicts == [("block",)] * 8_000
    hot_url_row_count = 8_000 / 3
    assert max(task_rows for stage in stages for task_rows in stage) < hot_url_row_count
