import math
import random

from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    MULTI_PARTITION_SETTINGS,
    assert_conflicting_columns_preserved,
    random_text,
    add_conflicting_columns,
)
from tests.support import create_df, sort_rows, collect_rows, settings
from tillhouse.llm.lines import hash_lines, remove_boilerplate, find_boilerplate_lines


def test_removes_only_lines_that_meet_site_threshold(spark):
    cases = [
        (
            1,
            "Notice\nfirst\n\n Notice\t\r\nhouse style\n",
            "a",
            "first\n\nhouse style\n",
            2,
        ),
        (2, "house style\nNotice\ntwo sites", "b", "house style\ntwo sites", 1),
        (3, "Notice", "", "", 1),
        (4, "two sites\nnotice\nhouse style", "a", "two sites\nnotice\nhouse style", 0),
        (5, "two sites\nNotice\nlast", None, "two sites\nlast", 1),
        (6, None, "c", None, 0),
        (7, "", "c", "", 0),
        (8, "\n \n", "d", "\n \n", 0),
        (9, "Notice\nsame id", "a", "same id", 1),
        (9, "Notice\nsame id", "a", "same id", 1),
        (9, "other text\nNotice", "a", "other text", 1),
        (None, "no id\nNotice", "a", "no id", 1),
        (10, "Notice\nlong\n" * 100_000, "a", "long\n" * 100_000, 100_000),
    ]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [case[:3] for case in cases]),
        "n_removed_lines",
        "line_hash",
    )
    with settings(spark, MULTI_PARTITION_SETTINGS):
        cleaned_df = remove_boilerplate(docs, min_sites=3)
        assert collect_rows(
            cleaned_df, "doc_id", "text", "n_removed_lines"
        ) == sort_rows((c[0], *c[3:]) for c in cases)
    assert_conflicting_columns_preserved(cleaned_df)


def test_keeps_first_copy_of_syndicated_article(spark):
    rng = random.Random(0)
    article, null_id_article = (
        f"{random_text(rng, 30)}\n \n{random_text(rng, 30)}" for _ in range(2)
    )
    cases = [
        (5, article, "a", " ", 2),
        (3, article, "b", article, 0),
        (3, article, "b", article, 0),
        (None, article, "c", " ", 2),
        (1, f"{article}\nown remark", "a", " \nown remark", 2),
        *[(None, null_id_article, site, null_id_article, 0) for site in "abc"],
        *[(7, "Short notice", site, "", 1) for site in "abc"],
    ]
    docs = add_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [case[:3] for case in cases]),
        "lines",
        "text_lines",
        "is_original",
    )
    cleaned_df = remove_boilerplate(docs, min_sites=3)
    assert collect_rows(cleaned_df, "doc_id", "text", "n_removed_lines") == sort_rows(
        (c[0], *c[3:]) for c in cases
    )
    assert cleaned_df.columns == [*docs.columns, "n_removed_lines"]
    assert (
        remove_boilerplate(docs, min_sites=3, article_bytes=math.inf)
        .filter("n_removed_lines = 0")
        .isEmpty()
    )


def test_exact_recount_corrects_hll_estimates_near_threshold(spark):
    rng = random.Random(0)
    site_counts = {
        random_text(rng, 8): n_sites for n_sites in [1, 5, *range(280, 320), 900]
    }
    rows = [
        (None, line, str(site))
        for line, n_sites in site_counts.items()
        for site in rng.sample(range(1000), n_sites)
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows)
    lines_df = hash_lines(docs)
    sketch_errors_df = lines_df.groupBy("line_hash").agg(
        (F.hll_sketch_estimate(F.hll_sketch_agg("site", 6)) >= 300)
        != (F.count("*") >= 300)
    )
    assert any(
        is_misclassified for _, is_misclassified in collect_rows(sketch_errors_df)
    )

    boilerplate_rows = collect_rows(
        find_boilerplate_lines(lines_df, 300, precision=6), "is_exact", "n_sites"
    )
    assert [n_sites for is_exact, n_sites in boilerplate_rows if is_exact] == list(
        range(300, 320)
    )
    assert [is_exact for is_exact, _ in boilerplate_rows].count(False) == 1


def test_handles_empty_input(spark):
    assert remove_boilerplate(create_df(spark, DOCUMENT_SCHEMA, [])).isEmpty()
