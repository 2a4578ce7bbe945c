"""Tokenize documents with a ``tokenizers`` file, encoding each distinct word only once.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. Data loaders can
map this layout directly into a tensor, and Spark can transfer it without processing each id.
"""

import os
from collections.abc import Iterator
from itertools import pairwise
from operator import itemgetter
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dimhistory.llm.batches import unflatten_bytes, flatten_bytes, concat_bytes
from dimhistory.llm.documents import WHITE_SPACE

ID_TYPE = np.dtype("<u4")

# Limits for the per-worker word cache: number of entries and bytes per word.
MAX_CACHED_WORDS = 340_000
MAX_CACHED_WORD_BYTES = 32

_WORDS_PER_CALL = 256
_IS_SPACE, _IS_LETTER, _IS_SIGN = (
    np.isin(np.arange(256), list(characters.encode()))
    for characters in (WHITE_SPACE, ascii_letters, punctuation.replace("'", ""))
)
_PROBE_TEXT = "It's 1 23 é.\n\nA  b?\r\n\t'd ́x\n U.S. e-mail http://a.com snake_case  "


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class DocumentEncoder:
    """Encodes texts on executors, exactly as the tokenizer would, and appends ``end_id`` to each.

    Special token strings in the input are treated as plain text. Many tokenizers never merge a word
    with the whitespace or punctuation after it, so texts can be split there and each word's ids
    cached per worker. If a tokenizer fails a check for this property, texts are encoded whole.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._end = np.array(end_id, ID_TYPE).tobytes()
        self.by_word = _supports_per_word_encoding(tokenizer)
        # Workers reuse broadcast values, so the word cache persists across tasks.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Values must be non-null UTF-8 bytes."""
        tokenizer, cache = self._shared.value
        tokenizer.encode_special_tokens = True
        if self.by_word:
            encoded = _encode_by_word(tokenizer, cache, texts)
        else:
            decoded = (text.decode(errors="replace") for text in texts.to_pylist())
            encoded = (_encode_whole(tokenizer, text) for text in decoded)
        return [ids + self._end for ids in encoded]


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    text = " ".join([*added_tokens, _PROBE_TEXT])
    data, text_bounds = flatten_bytes(pa.array([text]))
    words = unflatten_bytes(data, _word_bounds(data, text_bounds)).to_pylist()
    per_word_ids = b"".join(_encode_whole(tokenizer, word.decode()) for word in words)
    (batched_ids,) = _encode_by_word(tokenizer, {}, pa.array([text]))
    return per_word_ids == batched_ids == _encode_whole(tokenizer, text)


def _encode_whole(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def _encode_by_word(tokenizer: Tokenizer, cache: dict, texts: pa.Array) -> list[bytes]:
    data, text_bounds = flatten_bytes(texts)
    word_bounds = _word_bounds(data, text_bounds)
    dict_array = unflatten_bytes(data, word_bounds).dictionary_encode()
    distinct_words = dict_array.dictionary.to_numpy(zero_copy_only=False)
    encoded = list(map(cache.get, distinct_words))
    cache_misses = {
        index: distinct_words[index].decode(errors="replace")
        for index, ids in enumerate(encoded)
        if ids is None
    }
    for index, ids in _encode_words(tokenizer, cache_misses):
        encoded[index] = ids
        if (
            len(cache) < MAX_CACHED_WORDS
            and len(distinct_words[index]) <= MAX_CACHED_WORD_BYTES
        ):
            cache[distinct_words[index]] = ids
    per_word_ids = pa.array(encoded, pa.large_binary()).take(dict_array.indices)
    return concat_bytes(
        per_word_ids, np.searchsorted(word_bounds, text_bounds)
    ).to_pylist()


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return offsets that split texts after each word and where punctuation follows a letter."""
    is_space = _IS_SPACE[data]
    word_ends = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # Non-ASCII whitespace has UTF-8 lead byte 0xC2 (two bytes) or 0xE1 to 0xE3 (three bytes).
    two_byte_lead, three_byte_lead = (
        data.take(word_ends - width, mode="clip") for width in (2, 3)
    )
    may_be_space = (two_byte_lead == 0xC2) | (
        (three_byte_lead >= 0xE1) & (three_byte_lead <= 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _IS_LETTER[data[:-1]] & _IS_SIGN[data[1:]]
    is_boundary[word_ends[~may_be_space]] = is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _encode_words(
    tokenizer: Tokenizer, words: dict[int, str]
) -> Iterator[tuple[int, bytes]]:
    """Yield each word's index and token ids, batching words that cannot merge with a neighbour."""
    batchable_indices = []
    for index, word in words.items():
        if word[0] in WHITE_SPACE and word[-1] != " " and word[-1].isprintable():
            batchable_indices.append(index)
        else:
            yield index, _encode_whole(tokenizer, word)
    for batch_start in range(0, len(batchable_indices), _WORDS_PER_CALL):
        indices = batchable_indices[batch_start : batch_start + _WORDS_PER_CALL]
        batch = [words[index] for index in indices]
        encoding = tokenizer.encode("".join(batch), add_special_tokens=False)
        ids = np.array(encoding.ids, ID_TYPE).tobytes()
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        bounds = (
            np.searchsorted(token_starts, np.cumsum([0, *map(len, batch)]))
            * ID_TYPE.itemsize
        )
        yield from zip(
            indices, (ids[start:stop] for start, stop in pairwise(bounds.tolist()))
        )
