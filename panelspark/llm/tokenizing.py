"""Turning batches of texts into token ids with the ``tokenizers`` library, inside a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from panelspark.llm.arrays import counts_to_bounds, concat_ranges
from panelspark.llm.words import (
    to_string_array,
    is_ascii_alphanumeric,
    is_space,
    to_utf8_buffer,
)

_CACHE_BYTES = 12 << 20
_PIECES_PER_CALL, _WORDS_PER_STRING = 512, 64
# Pieces that the byte-level pattern is sure to leave whole: Latin letters, after at most one blank.
_SINGLE_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# Byte-level tokens spell a printable byte as itself, and the others as the characters from 256 on.
_PRINTABLE = np.isin(
    range(256), [ord(letter) for letter in pre_tokenizers.ByteLevel.alphabet()]
)
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE, range(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")
_SEPARATOR_CHAR = chr(_BYTE_TO_UNICODE[0])


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    Byte-level BPE encodes every word by itself. For such a tokenizer, texts are cut where its own
    pattern is sure to cut, and the library sees each distinct piece once. Other tokenizers, and
    chunks that hold one of the added tokens, get whole texts.

    With ``special_as_text``, the string of a special token is encoded like any other text.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        added = tokenizer.get_added_tokens_decoder().values()
        self._added = [
            token.content for token in added if not (token.special and special_as_text)
        ]
        vocabulary = tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1

        splitter = tokenizer.pre_tokenizer
        model = tokenizer.model
        self._by_piece = (
            tokenizer.normalizer is None
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and vocabulary.keys() >= set(splitter.alphabet())
            and [token for token in vocabulary if _SEPARATOR_CHAR in token]
            == [_SEPARATOR_CHAR]
        )
        if self._by_piece:
            # No piece comes twice, and the library never frees the cache of a discarded model.
            model._resize_cache(0)
        self._merges_only = Tokenizer(model)
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of non-null texts end to end, and their bounds."""
        if self._by_piece and not self._holds_added_token(texts):
            return self._encode_by_piece(texts)
        ids = [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
        return np.concatenate(ids), counts_to_bounds([len(own) for own in ids])

    def _holds_added_token(self, texts: pa.Array) -> bool:
        data = to_utf8_buffer(texts)[0].tobytes()
        return any(token.encode() in data for token in self._added)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._piece_ids = np.zeros(0, np.uint32)
        self._piece_bounds = np.zeros(1, np.int64)

    def _encode_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._pieces.nbytes > _CACHE_BYTES:
            self._forget()
        data, text_bounds = to_utf8_buffer(texts)
        cuts = _find_safe_split_offsets(data, text_bounds)
        coded = to_string_array(data, cuts).dictionary_encode()
        entries = self._memo_entries(coded.dictionary)
        pieces = coded.indices.to_numpy()
        starts = self._piece_bounds[entries].take(pieces)
        counts = self._piece_bounds[entries + 1].take(pieces) - starts
        bounds = counts_to_bounds(counts)[np.searchsorted(cuts, text_bounds)]
        return self._piece_ids.take(concat_ranges(starts, counts)), bounds

    def _memo_entries(self, distinct: pa.Array) -> np.ndarray:
        """Where the memo has each of some distinct pieces, after learning those that it lacked."""
        wanted_as = pc.index_in(self._pieces, distinct).fill_null(-1).to_numpy()
        known = np.flatnonzero(wanted_as >= 0)
        entries = np.full(len(distinct), -1)
        entries[wanted_as[known]] = known
        new = np.flatnonzero(entries < 0)
        is_word = np.asarray(
            pc.match_substring_regex(distinct.take(new), _SINGLE_WORD_PATTERN)
        )
        for chosen, encode in (
            (new[is_word], self._word_ids),
            (new[~is_word], self._other_ids),
        ):
            entries[chosen] = len(self._pieces) + np.arange(len(chosen))
            self._learn(distinct.take(chosen), encode)
        return entries

    def _word_ids(self, words: pa.Array) -> np.ndarray:
        """Glue words together with a byte that no merge involves: a string has a fixed cost."""
        data, bounds = to_utf8_buffer(words, after=b"\0")
        spelt = _BYTE_TO_UNICODE.take(data).tobytes().decode("utf-16-le")
        starts = bounds[:-1:_WORDS_PER_STRING].tolist()
        strings = [spelt[start:end] for start, end in zip(starts, [*starts[1:], None])]
        ids = _encode_text(self._merges_only, strings)
        return ids[ids != self._merges_only.token_to_id(_SEPARATOR_CHAR)]

    def _other_ids(self, pieces: pa.Array) -> np.ndarray:
        return _encode_text(self._tokenizer, pieces.to_pylist())

    def _learn(
        self, pieces: pa.Array, encode: Callable[[pa.Array], np.ndarray]
    ) -> None:
        """Encode new pieces; the bytes that their tokens stand for show where each piece ends."""
        known = len(self._piece_ids)
        calls = range(0, len(pieces), _PIECES_PER_CALL)
        new = (encode(pieces.slice(start, _PIECES_PER_CALL)) for start in calls)
        self._piece_ids = np.concatenate([self._piece_ids, *new])
        token_ends = np.cumsum(self._token_bytes[self._piece_ids[known:]])
        piece_ends = np.cumsum(pc.binary_length(pieces).to_numpy())
        ends = known + np.searchsorted(token_ends, piece_ends, "right")
        self._piece_bounds = np.concatenate([self._piece_bounds, ends])
        self._pieces = pa.concat_arrays([self._pieces, pieces])


def _encode_text(tokenizer: Tokenizer, text: str | list[str]) -> np.ndarray:
    options = {"is_pretokenized": isinstance(text, list), "add_special_tokens": False}
    return np.array(tokenizer.encode_batch_fast([text], **options)[0].ids, np.uint32)


def _find_safe_split_offsets(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Offsets at which the byte-level pattern cuts, whatever stands further away."""
    cuts = np.zeros(len(data) + 1, bool)
    # White space outside ASCII starts with one of the bytes C2 and E1 to E3.
    solid = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    solid[text_bounds[text_bounds < len(data)]] = False
    last_space = is_space(data[:-1]) & solid[1:]
    cuts[:-2] = last_space
    # A blank goes with the word after it; other white space stands alone.
    cuts[1:-1] |= last_space & (data[:-1] != 0x20)
    alphanumeric = is_ascii_alphanumeric(data)
    cuts[1:-1] |= alphanumeric[:-1] & ~alphanumeric[1:] & (data[1:] - 0x21 < 0x5E)
    cuts[text_bounds] = True
    return np.flatnonzero(cuts)
