import random

from pyspark.sql.functions import col, lit

from tallyhouse.llm import jobs
from tallyhouse.llm.urls import UrlModel, apply_rules, classify_urls
from tests.support import read_input_rows, get_physical_plan

# Maps each URL to its expected (host, path, rule, verdict). All URLs are synthetic.
CASES = {
    "http://example.org/": ("example.org", "/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, None),
    "https://WWW.Example.ORG/es/1?x=/y#z": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://a.b.example.org/en/123": (
        "a.b.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "x://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
    "http://É.com#/fr/": ("É.com", "", None, None),
    "http://a.com:80/fr/": ("a.com:80", "/fr/", None, None),
    "http://a.net/http://b.com/fr/": ("a.net", "/http://b.com/fr/", None, None),
    "http://"
    + "a." * 20_000
    + "com/fr/": ("a." * 20_000 + "com", "/fr/", "com/fr/", "allow"),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def create_pages_df(spark, urls):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return pages_df.withColumns(
        dict.fromkeys(
            ["host", "verdict", "_host", "_rules", "_url", "odd.name"], lit("mine")
        )
    )


def create_rules_df(spark, rules):
    return spark.createDataFrame(
        list(rules), "host string, path string, verdict string"
    )


def test_classify_urls_applies_rules_then_falls_back_to_model(spark):
    result = classify_urls(
        create_pages_df(spark, [*CASES] * 2), create_rules_df(spark, jobs.URL_RULES)
    ).collect()
    assert len(result) == 2 * len(CASES)
    for row in result:
        *expected_fields, verdict = CASES[row.url]
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (
            verdict or ("block" if row.block_probability > 0.5 else "allow")
        )
        assert {row["_host"], row["_rules"], row["_url"], row["odd.name"]} == {"mine"}


def test_block_rule_takes_precedence_among_equal_length_rules(spark):
    rules_df = create_rules_df(
        spark, [("A.com", "/", "allow"), ("com", "/xy", "block"), (None, "/", "block")]
    )
    assert (
        apply_rules(create_pages_df(spark, ["http://a.com/xyz"]), rules_df).first().rule
        == "com/xy"
    )


def test_empty_tables(spark):
    assert (
        classify_urls(
            create_pages_df(spark, []), create_rules_df(spark, jobs.URL_RULES)
        ).collect()
        == []
    )
    assert {
        row.verdict
        for row in classify_urls(
            create_pages_df(spark, CASES), create_rules_df(spark, [])
        ).collect()
    } == {"allow"}


def test_model_generalizes_to_unseen_hosts(spark):
    rng = random.Random(0)

    def make_labeled_url():
        blocked, (host_token, path_token) = rng.random() < 0.3, (
            "".join(rng.choices("abcdefghiklmnop", k=6)) for _ in "12"
        )
        word = rng.choice(
            ["casino", "pills", "jackpot"]
            if blocked
            else ["library", "garden", "recipes", "school"]
        )
        return (
            rng.choice(
                [
                    f"http://{host_token}{word}.test/{path_token}",
                    f"https://{host_token}.test/{word}-{path_token}",
                ]
            ),
            blocked,
        )

    rows = [make_labeled_url() for _ in range(800)]
    train_df, held_out_df = (
        spark.createDataFrame(rows[offset::2], "url string, blocked boolean")
        for offset in (0, 1)
    )
    is_correct = (
        UrlModel.fit(train_df, max_urls=300).block_probability("url") > 0.5
    ) == col("blocked")
    assert held_out_df.filter(is_correct).count() >= 0.97 * 400


def test_job_classifies_every_page_without_python_udfs(spark, sample_dir):
    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    rows = verdicts_df.collect()
    assert sorted(row.page_id for row in rows) == sorted(
        page["page_id"] for page in read_input_rows(sample_dir, "pages")
    )
    assert {row.verdict for row in rows} == {"allow", "block"} and any(
        row.rule is None for row in rows
    )
    assert not any(
        name in get_physical_plan(verdicts_df) for name in ("Python", "Arrow", "RDD")
    )
