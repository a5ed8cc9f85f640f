import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roamledger.llm import queries
from roamledger.llm.packing import (
    SequenceLimits,
    pack_examples,
    bin_pack_by_dot_product,
)
from roamledger.llm.tokens import broadcast_encoder, resolve_tokenizer_path
from tests.llm.corpus import read_fixture_rows, generate_text, write_table, table
from tests.support import assert_same_rows

EXAMPLE_SCHEMA = "doc_id string, prompt string, text string"


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.TOKENIZER_FILENAME)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_rows(rows, key_fn, offset_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[key_fn(row)].append(row)
    for segments in groups.values():
        assert [seg[offset_col] for seg in segments] == [
            0,
            *np.cumsum([seg.length for seg in segments])[:-1],
        ]
    return groups


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_ids(spark, name):
    rng = random.Random(1)
    parts = [*"aAzJÉéßİΣ𠮷9.,!' \t\n\x0b\x1c\x00\xa0\u0301\u030c", "'s", "'LL", "The"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = broadcast_encoder(spark, resolve_tokenizer_path(name))()
    for batch in (texts[:3000], texts[2000:], [""]):
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(batch, add_special_tokens=False)
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder(pa.array(["x", *batch])[1:])
        ] == expected


def test_every_token_is_packed_once_with_little_padding(spark, tmp_path, encode):
    rows = read_fixture_rows("documents", "doc_id", "text") + [
        (-1, None),
        (-2, ""),
        (-3, "a " * 4095),
        (-4, generate_text(1, 30_000)),
    ]
    segments = queries.packed_sequences(
        spark, write_table(spark, tmp_path, "documents", rows)
    ).collect()
    by_document = group_rows(segments, lambda seg: seg.doc_id, "start")
    for doc_id, text in rows:
        ids = np.array([*encode(text), 2], "<u4")
        assert sum(seg.length for seg in by_document[doc_id]) == len(ids)
        for seg in by_document[doc_id]:
            expected_ids = ids[seg.start : seg.start + seg.length]
            assert (seg.ids_crc32, seg.doc_tokens) == (
                zlib.crc32(expected_ids.tobytes()),
                len(ids),
            )
    seq_lengths = [
        sum(seg.length for seg in group)
        for group in group_rows(
            segments, lambda seg: seg.sequence_id, "offset"
        ).values()
    ]
    assert max(seq_lengths) <= 4096 and np.mean(seq_lengths) > 0.99 * 4096


def test_instruction_packing_respects_all_limits_regardless_of_input_order(
    spark, path, encode
):
    # Synthetic prompts and answers.
    rng = random.Random(2)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    rows = [
        (
            str(n),
            generate_text(n, rng.choice([0, 3, 15, 80])),
            generate_text(-n, rng.choice([1, 2, 8, 40])),
        )
        for n in range(200)
    ]
    rows += [("twice", "ask", "answer")] * 2 + [(None, None, None)]

    def pack(df):
        return pack_examples(
            df, path, 2, prompt="prompt", limits=limits, pool_bytes=150_000
        ).collect()

    segments = pack(table(spark, rows, EXAMPLE_SCHEMA))
    for group in group_rows(segments, lambda seg: seg.sequence_id, "offset").values():
        assert (
            len(group) <= 4
            and sum(seg.length for seg in group) <= 128
            and sum(seg.loss_tokens for seg in group) <= 48
        )
    by_example = group_rows(segments, lambda seg: (seg.example_id, seg.copy), "start")
    assert (
        len(by_example) == len(rows)
        and len({seg.sequence_id >> 32 for seg in segments}) == 3
    )
    for example_id, prompt, text in rows:
        group = by_example[example_id, 0]
        ids = np.frombuffer(b"".join(seg.token_ids for seg in group), "<u4")
        assert ids.tolist() == [*encode(prompt), *encode(text), 2]
        assert sum(seg.loss_tokens for seg in group) == len(encode(text)) + 1
    assert_same_rows(
        pack(table(spark, rows[::-1], EXAMPLE_SCHEMA).repartition(3)), segments
    )


def test_heavily_duplicated_row_is_spread_across_pools(spark, path, encode):
    rows = [(n, generate_text(n, 10)) for n in range(10_000)] + [
        (None, "the same again")
    ] * 5_000
    segments = pack_examples(table(spark, rows), path, 2, pool_bytes=2 << 20).collect()
    duplicates = [seg for seg in segments if seg.example_id is None]
    assert sorted(seg.copy for seg in duplicates) == list(range(5_000))
    assert {seg.length for seg in duplicates} == {len(encode("the same again")) + 1}
    assert sorted(seg[:2] for seg in segments if seg.example_id is not None) == [
        (n, 0) for n in range(10_000)
    ]
    assert (
        max(Counter(seg.sequence_id >> 32 for seg in segments).values())
        < len(rows) / 10
    )
    assert (
        max(
            map(
                len,
                group_rows(segments, lambda seg: seg.sequence_id, "offset").values(),
            )
        )
        <= 64
    )


def test_bin_packing_pairs_complementary_items_and_separates_duplicates():
    long_prompts = [(70, 1, 10)] * 3
    long_answers = [(30, 1, 30)] * 3
    demands = np.array(long_prompts + long_answers).T
    bins = bin_pack_by_dot_product(demands, (100, 8, 40), np.arange(6))
    assert [sorted(item // 3 for item in items) for items in bins] == [[0, 1]] * 3
    assert list(
        bin_pack_by_dot_product(np.ones((3, 4), int), (2, 2, 2), np.array([0, 0, 1, 1]))
    ) == [[0, 2], [1, 3]]


def test_empty_input_returns_no_rows(spark, path):
    assert pack_examples(table(spark, []), path, 2).collect() == []
