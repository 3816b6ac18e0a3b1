"""Tests for content-defined line chunking and chunk deduplication."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from daybook.llm import line_dedup
from daybook.llm.line_dedup import split_line_chunks, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import collect_multiset, collect_rows


def get_chunks(spark, texts):
    chunked_df = create_documents_df(spark, enumerate(texts)).select(
        "text", split_line_chunks(F.col("text"))
    )
    return dict(collect_rows(chunked_df))


def test_chunking_is_lossless_and_shift_resistant(spark):
    rng = random.Random(0)
    block = generate_text(rng, 400, 4)
    shifted = [
        f"{generate_text(rng, 4 * n, 4)}\n{block}\n{generate_text(rng, 8, 4)}"
        for n in range(1, 6)
    ]
    chunks = get_chunks(
        spark, [block, *shifted, "", "\n", "a\n\n\nb\r\n", "same\n" * 50]
    )
    assert all("\n".join(parts) == text for text, parts in chunks.items())
    assert len(chunks[block]) > 20 and all("\n" in chunk for chunk in chunks[block])
    assert all(set(chunks[block][1:-1]) <= set(chunks[text]) for text in shifted)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_chunk_deduplication_matches_brute_force(spark, monkeypatch, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(
            line_dedup, "_chunk_hash", lambda chunk: F.xxhash64(chunk) % 2
        )
    rng = random.Random(1)
    blocks = [generate_text(rng, 3 * rng.randint(1, 14), 3) for _ in range(12)] + [
        "\n \n"
    ]
    texts = [
        "\n".join(
            rng.choice([rng.choice(blocks), generate_text(rng, 6, 3)]) for _ in range(5)
        )
        for _ in range(60)
    ]
    texts += [texts[0]] * 30 + [generate_text(rng, 60_000, 5)] * 2
    chunks = get_chunks(spark, texts)
    seen = set()
    expected = []
    for doc_id, text in enumerate(texts):
        retained_lines = []
        for chunk in chunks[text]:
            if (
                chunk not in seen
                or sum(map(bool, map(words_of, chunk.split("\n")))) < 2
            ):
                retained_lines += chunk.split("\n")
            seen.add(chunk)
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )

    deduplicated_df = remove_repeated_chunks(
        create_documents_df(spark, enumerate(texts))
    )
    assert sorted(collect_rows(deduplicated_df)) == expected
    assert expected[-1][1] == "" and expected[-2][1] == texts[-2]


def test_long_run_of_identical_lines_is_chunked_and_deduplicated(spark):
    rng = random.Random(3)
    run_lengths = {
        f"line {i}": run_length
        for i, run_length in enumerate([10, 11, 181, 182, 20_000])
    }
    texts = [
        "\n".join(
            [
                generate_text(rng, 3 * i + 3, 3),
                *[line] * run_length,
                generate_text(rng, 9, 3),
            ]
        )
        for i, (line, run_length) in enumerate(run_lengths.items())
    ]
    deduplicated_df = remove_repeated_chunks(
        create_documents_df(spark, enumerate(texts))
    )
    for (_, text, n_removed), original, line in zip(
        sorted(collect_rows(deduplicated_df)), texts, run_lengths, strict=True
    ):
        # One pair of lines is retained, plus any that share a chunk with the surrounding text.
        assert 2 <= text.split("\n").count(line) == run_lengths[line] - n_removed <= 7
        assert text.replace(f"{line}\n", "") == original.replace(f"{line}\n", "")
    assert all(
        "\n" in chunk for parts in get_chunks(spark, texts).values() for chunk in parts
    )


def test_preserves_edge_case_rows_and_single_repeated_lines(spark):
    rng = random.Random(2)
    text = generate_text(rng, 60, 3)
    docs_with_header = [
        (doc_id, f"Contents\n{generate_text(rng, 30, 3)}") for doc_id in range(5)
    ]
    unchanged = [*EDGE_CASE_ROWS, *docs_with_header, (7, text), (7, text)]
    deduplicated_df = remove_repeated_chunks(
        create_documents_df(spark, [*unchanged, (None, text)])
    )
    assert collect_multiset(deduplicated_df) == Counter(
        [*((*row, 0) for row in unchanged), (None, "", 20)]
    )
