"""Encode text as token ids on executors, using a tokenizer file from the `tokenizers` library."""

import json
import os
from collections.abc import Callable
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

TOKEN_DTYPE = np.dtype("<u4")

# Maps each text to its token ids, serialized as the bytes of a `TOKEN_DTYPE` array.
Encoder = Callable[[pa.Array], list[bytes]]

# Pipeline of a tokenizer that lowercases, drops whitespace and never merges letters with punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_REMEMBERED_WORDS = 600_000
_REMEMBERED_LENGTH = 40
_WORDS_PER_CALL = 4096


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Read a tokenizer file on the driver, broadcast it and return an encoder factory for tasks to call.

    No special tokens are added. Each Python worker reuses one copy of a broadcast variable across its
    tasks, so the loaded tokenizer and the word cache are stored in the broadcast value.
    """
    definition = Path(path).read_text(encoding="utf-8")
    encode_per_word = _supports_per_word_encoding(json.loads(definition))
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": definition, "words": {}}
    )

    def get_encoder() -> Encoder:
        state = broadcast_state.value
        pa.default_memory_pool().release_unused()
        if "tokenizer" not in state:
            # Each task has one core, so extra threads would only waste memory.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["tokenizer"].no_truncation()
            state["tokenizer"].no_padding()
        if encode_per_word:
            return lambda texts: _encode_by_word(
                state["tokenizer"], state["words"], texts
            )
        return lambda texts: _encode(state["tokenizer"], texts.to_pylist())

    return get_encoder


def _supports_per_word_encoding(definition: dict) -> bool:
    """Check whether encoding lowercased words and trailing punctuation separately matches encoding the full text."""
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        (definition.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition.get("pre_tokenizer") or {}).get("pretokenizers")
        == _WORD_SPLITTERS
        and all(
            token.startswith("<") and len(token.split()) == 1 for token in added_tokens
        )
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [np.array(encoding.ids, TOKEN_DTYPE).tobytes() for encoding in encodings]


def _encode_by_word(
    tokenizer: Tokenizer, cache: dict[str, bytes], texts: pa.Array
) -> list[bytes]:
    """Return the same ids as `_encode`, tokenizing each distinct word only once."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary
    is_plain = pc.match_substring_regex(distinct_words, _PLAIN_WORD_PATTERN)
    normalized = pc.if_else(
        is_plain, pc.ascii_lower(pc.ascii_rtrim(distinct_words, ".,")), distinct_words
    )
    has_punctuation = pc.less(
        pc.binary_length(normalized), pc.binary_length(distinct_words)
    )
    punctuation = pc.if_else(
        has_punctuation, pc.utf8_slice_codeunits(distinct_words, -1), ""
    )
    ids = pc.binary_join_element_wise(
        *(
            _lookup_token_ids(tokenizer, cache, part)
            for part in (normalized, punctuation)
        ),
        b"",
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices)), b""
    ).to_pylist()


def _lookup_token_ids(
    tokenizer: Tokenizer, cache: dict[str, bytes], words: pa.Array
) -> pa.Array:
    dict_encoded = words.dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids = list(map(cache.get, distinct_words))
    cache_misses = iter([i for i, cached_ids in enumerate(ids) if cached_ids is None])
    while batch := list(islice(cache_misses, _WORDS_PER_CALL)):
        for i, encoded in zip(
            batch, _encode(tokenizer, [distinct_words[i] for i in batch])
        ):
            ids[i] = encoded
            if (
                len(cache) < _REMEMBERED_WORDS
                and len(distinct_words[i]) <= _REMEMBERED_LENGTH
            ):
                cache[distinct_words[i]] = encoded
    return pa.array(ids, pa.binary()).take(dict_encoded.indices)
