"""Test spaced-seed decontamination against a brute-force sliding-window reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from courtflow.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from courtflow.llm.queries import benchmark_contamination
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    generate_text,
    replace_words,
    with_conflicting_columns,
)
from tests.support.compare import to_rows, to_sorted_tuples
from tests.support.plans import get_physical_plan, find_shuffles
from tests.support.tables import read_rows


def make_benchmark_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def max_window_matches(text, item, window=13):
    match_matrix = np.equal.outer(text.split(), item.split())
    diagonals = (
        match_matrix.diagonal(offset)
        for offset in range(1 - match_matrix.shape[0], match_matrix.shape[1])
    )
    return max(
        np.convolve(diagonal, np.ones(window, int)).max() for diagonal in diagonals
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapRule(masks=("#######",))


@pytest.mark.usefixtures("side_by_side")
def test_overlap_tolerates_two_substitutions_but_not_three(spark):
    item = " ".join(f"word{position}" for position in range(13))
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (doc_id, f"{generate_text(5, doc_id)} {replace_words(item, *positions)} end")
        for doc_id, positions in enumerate(substitutions)
    ]
    overlaps = find_benchmark_overlaps(
        documents(spark, rows), make_benchmark_df(spark, item)
    )
    unchanged = [
        sorted(set(range(13)) - set(positions))
        for positions in substitutions
        if len(positions) == 2
    ]
    expected = [
        (doc_id, 11, 5 + positions[0], 5 + positions[-1])
        for doc_id, positions in enumerate(unchanged)
    ]
    assert (
        to_sorted_tuples(
            overlaps, "doc_id", "matched_tokens", "first_token", "last_token"
        )
        == expected
    )


@pytest.mark.usefixtures("side_by_side")
def test_overlaps_match_brute_force_on_small_vocabulary(wide_spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(8, 24))) for _ in range(140)]
    rows = list(enumerate(texts[:120]))
    items = texts[120:]
    expected = [
        (doc_id, item_id, matched_tokens)
        for doc_id, text in rows
        for item_id, item in enumerate(items)
        if (matched_tokens := max_window_matches(text, item))
        >= min(len(item.split()), 11)
    ]
    overlaps = find_benchmark_overlaps(
        documents(wide_spark, rows), make_benchmark_df(wide_spark, *items)
    )
    plan = get_physical_plan(overlaps)
    assert not re.search("Python|Arrow|Pandas", plan) and not any(
        " tokens#" in shuffle for shuffle in find_shuffles(plan)
    )
    assert 100 < len(expected) < 1500
    assert to_sorted_tuples(overlaps, "doc_id", "item_id", "matched_tokens") == expected


@pytest.mark.usefixtures("side_by_side")
def test_drop_contaminated_matches_brute_force_and_handles_shared_prompt(wide_spark):
    rng = random.Random(2)
    prompt = generate_text(30, 5, "south")
    texts = [" ".join(rng.choices("ab", k=rng.randint(8, 20))) for _ in range(123)]
    rows, items = list(enumerate(texts[:120])), texts[120:]
    clean = [
        row
        for row in rows
        if all(
            max_window_matches(row[1], item) < min(len(item.split()), 11)
            for item in items
        )
    ]
    rows += [(1000 + i, f"page {i} {prompt}") for i in range(1500)]
    items += [f"{prompt} question {i}" for i in range(1500)]
    decontaminated = drop_contaminated(
        documents(wide_spark, rows), make_benchmark_df(wide_spark, *items)
    )
    assert 10 < len(clean) < 110
    assert to_sorted_tuples(decontaminated, "doc_id", "text") == clean


@pytest.mark.usefixtures("side_by_side")
def test_handles_formatting_short_items_and_edge_case_rows(spark):
    item = generate_text(20, 70, "south")
    short_item = "what is two plus two"
    items = make_benchmark_df(spark, item, item, short_item, None, "", "?!")
    contaminated = [
        (1, item.upper().replace(" ", ",\n")),
        (2, f"{generate_text(50_000, 2)} {item}"),
        (3, f"{short_item}?"),
        (None, item),
    ]
    clean = [
        *make_edge_case_rows(100),
        (4, f"so {short_item}"),
        (1, "a clean text under a leaking id"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*contaminated, contaminated[0], *clean])
    )
    flags = to_rows(flag_contaminated(docs, items))
    assert len(flags) == docs.count()
    assert to_sorted_tuples(
        [row for row in flags if row["contaminated"]],
        "doc_id",
        "n_items",
        "item_id",
        "first_token",
    ) == [
        (None, 2, 0, 0),
        (1, 2, 0, 0),
        (1, 2, 0, 0),
        (2, 2, 0, 50_000),
        (3, 1, 2, 0),
    ]
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns
    assert to_sorted_tuples(decontaminated, "doc_id", "text") == to_sorted_tuples(
        documents(spark, clean), "doc_id", "text"
    )


@pytest.mark.usefixtures("side_by_side")
def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # The questions and surrounding text are synthetic test data.
    chinese = "小明有五个苹果，吃了两个，还剩几个苹果"
    japanese = "フクロウはなぜ夜にコーヒーを飲むのか"
    thai = "นกฮูกกินอะไรเป็นอาหารในตอนกลางคืน"
    short_item = "天空为什么是蓝色"
    russian = "достопримечательность"
    items = make_benchmark_df(
        spark, chinese, japanese, thai, short_item, russian, "苹果"
    )
    contaminated = [
        (0, f"老师问{chinese}请回答"),
        (1, f"quiz{japanese}と聞いた"),
        (2, f"ครูถาม{thai}ครับ"),
        (3, f"请问{short_item}的呢"),
        (4, f"老师问{chinese.replace('五', '六').replace('两', '三')}请回答"),
    ]
    clean = [(5, "今天市场上的苹果很便宜，小明买了几个"), (6, f"это {russian} города")]
    docs = documents(spark, [*contaminated, *clean])
    overlaps = to_sorted_tuples(
        find_benchmark_overlaps(docs, items), "doc_id", "item_id", "first_token"
    )
    assert overlaps == [(0, 0, 3), (1, 1, 1), (2, 2, 5), (3, 3, 2), (4, 0, 3)]
    assert to_sorted_tuples(drop_contaminated(docs, items), "doc_id", "text") == clean


@pytest.mark.usefixtures("side_by_side")
def test_query_flags_all_exact_matches_without_false_positives(spark, season_dir):
    def read_normalized_texts(table, key):
        rows = read_rows(season_dir, table)
        return {
            row[key]: " ".join(re.findall(r"[^\W_]+", row["text"].lower()))
            for row in rows
        }

    texts = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    flagged = dict(
        to_sorted_tuples(
            benchmark_contamination(spark, season_dir).where("contaminated"),
            "doc_id",
            "item_id",
        )
    )
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in items.values())
    }
    assert exact_match_ids and exact_match_ids <= flagged.keys()
    assert all(
        max_window_matches(texts[doc_id], items[item_id]) >= 11
        for doc_id, item_id in flagged.items()
    )
