"""Tests for SimHash, the Hamming index and benchmark contamination detection."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.llm.decontamination import MatchConfig, flag_contamination
from daybook.llm.plans import benchmark_leaks
from daybook.llm.simhash import BITS, HammingIndex, with_simhashes
from daybook.sources.scratch import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    get_ngrams,
    words_of,
)
from tests.support import collect_multiset, collect_rows


def to_signed(bits):
    return bits - (bits >> BITS - 1 << BITS)


def create_benchmark_df(spark, items):
    return create_small_df(spark, list(items), "item_id long, text string")


def test_simhash_is_bitwise_majority(spark):
    rng, sizes = random.Random(0), [1, 3, 9, 13, 31]
    hashes = [to_signed(rng.getrandbits(BITS)) for _ in range(60)]
    windows_df = create_small_df(
        spark, [(hashes, i) for i in range(30)], "hashes array<long>, start int"
    )

    def compute_simhash(values):
        votes = [sum(value >> bit & 1 for value in values) for bit in range(BITS)]
        return to_signed(
            sum(1 << bit for bit in range(BITS) if 2 * votes[bit] > len(values))
        )

    for start, *actual in collect_rows(with_simhashes(windows_df, sizes, ["start"])):
        assert actual == [
            compute_simhash(hashes[start : start + size]) for size in sizes
        ]


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(3, 4), HammingIndex(8, 3)]
)
def test_fingerprints_within_radius_share_index_key(spark, index):
    rng = random.Random(1)
    pairs = []
    for _ in range(300):
        fingerprint = rng.getrandbits(BITS)
        flip_mask = sum(1 << bit for bit in rng.sample(range(BITS), index.radius))
        pairs.append((to_signed(fingerprint), to_signed(fingerprint ^ flip_mask)))
    stored_keys = index.stored_keys(F.col("one"), F.lit(2))
    overlaps_df = create_small_df(spark, pairs, "one long, other long").select(
        *(
            F.arrays_overlap(
                stored_keys, F.array(*index.probe_keys(F.col("other"), F.lit(kind)))
            )
            for kind in (2, 3)
        )
    )
    assert set(collect_rows(overlaps_df)) == {(True, False)}


def test_detects_exact_copies_at_any_offset(spark):
    rng = random.Random(2)
    items = dict(
        enumerate(generate_text(rng, size, 6) for size in (8, 9, 14, 20, 35, 59, 300))
    )
    offsets = [0, 1, 2, 3, *range(375, 390), 40_000]
    insertions = [
        (i % len(items), offset) for i, offset in enumerate(offsets * len(items))
    ]
    contaminated_rows = [
        (
            doc_id,
            f"{generate_text(rng, offset)} {items[item_id]} {generate_text(rng, doc_id % 3)}",
            [item_id],
        )
        for doc_id, (item_id, offset) in enumerate(insertions)
    ]
    contaminated_rows += [
        (500, items[3].upper().replace(" ", ", "), [3]),
        (None, f"{items[0]}\n{items[4]}\n{items[0]}", [0, 4]),
        *[(-4, items[1], [1])] * 2,
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (600, generate_text(rng, 5000)),
        (601, items[5][:100]),
    ]
    docs_df = create_documents_df(
        spark, [*(row[:2] for row in contaminated_rows), *clean_rows]
    )
    edge_case_items = [(20, None), (21, ""), (22, "one"), (0, items[0])]

    flagged_df = flag_contamination(
        docs_df, create_benchmark_df(spark, [*items.items(), *edge_case_items])
    )
    actual = collect_rows(
        flagged_df, "doc_id", "contaminated", "similarity", "item_ids"
    )
    assert Counter((*row[:3], *row[3]) for row in actual) == Counter(
        [(doc_id, True, 1.0, *ids) for doc_id, _, ids in contaminated_rows]
        + [(doc_id, False, 0.0) for doc_id, _ in clean_rows]
    )


def test_detects_most_copies_with_one_word_changed(spark):
    rng = random.Random(3)
    items = [words_of(generate_text(rng, rng.randint(40, 60))) for _ in range(60)]
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    for item in items:
        item[rng.randrange(len(item))] = "changed"
    texts = [
        " ".join([generate_text(rng, n), *item, generate_text(rng, 9)])
        for n, item in enumerate(items)
    ]
    flagged_df = flag_contamination(
        create_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert flagged_df.where(
        "item_ids = array(doc_id) AND similarity < 1"
    ).count() >= 0.85 * len(items)


def test_near_duplicate_detection_matches_brute_force(spark):
    rng = random.Random(6)
    boilerplate = generate_text(rng, 6)
    items = [
        f"{boilerplate} " * (i % 3) + generate_text(rng, rng.randint(15, 48))
        for i in range(60)
    ]
    # Synthetic copies with intentional edits. Some are preceded by a prefix of the original item.
    edited_copies = [
        (
            item_id,
            f"{item[: 20 * n]} {generate_text(rng, item_id)} {apply_random_edits(rng, item, n_edits)} {boilerplate}",
        )
        for item_id, item in enumerate(items)
        for n_edits in range(1, 5)
        for n in range(3)
    ]
    doc_freq = Counter(
        shingle for item in items for shingle in set(get_ngrams(words_of(item), 3))
    )

    def sum_idf(shingles):
        return math.fsum(
            math.log1p(len(items) / doc_freq[shingle]) for shingle in shingles
        )

    def compute_similarity(item_tokens, doc_tokens):
        item_shingles = set(get_ngrams(item_tokens, 3))
        width = len(item_tokens) + len(item_tokens) // 8 * 2
        windows = (
            get_ngrams(doc_tokens[i : i + width], 3) for i in range(len(doc_tokens))
        )
        return round(
            max(sum_idf(item_shingles.intersection(window)) for window in windows)
            / sum_idf(item_shingles),
            12,
        )

    expected = {
        (doc_id, item_id): score
        for doc_id, (item_id, text) in enumerate(edited_copies)
        if (score := compute_similarity(words_of(items[item_id]), words_of(text)))
        >= 0.7
    }
    docs_df = create_documents_df(spark, enumerate(text for _, text in edited_copies))
    flagged_rows = flag_contamination(
        docs_df, create_benchmark_df(spark, enumerate(items))
    ).collect()
    actual = {
        (row.doc_id, item_id): row.similarity
        for row in flagged_rows
        for item_id in row.item_ids
    }
    assert len(actual) == len(expected) and len(edited_copies) / 2 < len(
        expected
    ) < len(edited_copies)
    assert actual == pytest.approx(expected)


def test_common_shingles_are_downweighted(spark):
    rng = random.Random(4)
    instruction = generate_text(rng, 40)
    items = [f"{instruction} {generate_text(rng, 8)}" for _ in range(30)]
    doc_freq = Counter(
        shingle for item in items for shingle in set(get_ngrams(words_of(item), 3))
    )

    def sum_idf(text):
        shingles = set(get_ngrams(words_of(text), 3))
        return sum(math.log1p(len(items) / doc_freq[shingle]) for shingle in shingles)

    docs_df = create_documents_df(
        spark, [(1, f"{instruction} and then something else entirely")]
    )
    no_threshold_config = MatchConfig(min_similarity=0.0)
    flagged_df = flag_contamination(
        docs_df, create_benchmark_df(spark, enumerate(items)), no_threshold_config
    )
    ((similarity,),) = collect_rows(flagged_df, "similarity")
    assert similarity == pytest.approx(sum_idf(instruction) / min(map(sum_idf, items)))
    assert similarity < MatchConfig().min_similarity < 38 / 46


def test_detects_long_excerpts_and_items_without_spaces(spark, tmp_path):
    rng = random.Random(7)
    long_item = words_of(generate_text(rng, 300))
    multiline_item = generate_text(rng, 45, 15)
    # Synthetic items: random CJK characters and a phrase of long words.
    cjk_item = "".join(chr(0x4E00 + rng.randrange(5000)) for _ in range(21))
    long_words = "Characterize electroencephalographic abnormalities"
    items = [
        " ".join(long_item),
        multiline_item,
        cjk_item,
        long_words,
        "a short one",
        cjk_item[:5],
    ]
    cases = [
        (
            f"{generate_text(rng, 30)} {' '.join(long_item[50:250])} {generate_text(rng, 30)}",
            [0],
        ),
        (" ".join(long_item[123:193]), [0]),
        (f"{generate_text(rng, 30)} {multiline_item.splitlines()[1]}", [1]),
        *(
            (f"{'文' * n}{cjk_item[:9]}\n{cjk_item[9:]}{'字' * (n % 2)}", [2])
            for n in range(12)
        ),
        (f"{generate_text(rng, 30)} {long_words.upper()}!", [3]),
        (" ".join(long_item[:20]), []),
        (f"{cjk_item[:-1]} a short one", []),
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, _ in cases))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_benchmark_df(spark, enumerate(items)).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert sorted(collect_rows(benchmark_leaks(spark, str(tmp_path)))) == [
        (doc_id, bool(ids), len(ids), float(bool(ids)))
        for doc_id, (_, ids) in enumerate(cases)
    ]


def test_empty_benchmark_flags_no_documents(spark):
    docs_df = create_documents_df(spark, [(1, generate_text(random.Random(5), 100))])
    assert collect_multiset(
        flag_contamination(docs_df, create_benchmark_df(spark, [])), "contaminated"
    ) == {(False,): 1}
