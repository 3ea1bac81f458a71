"""Text encoding with a `tokenizers` model, cached per word so cost scales with the number of distinct words."""

from array import array
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import Model

from txrisk.llm.memo import Memo

# No Unicode normal form composes these letters with each other, so they can be normalised one at a time.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PLAIN_WORD_PATTERN = f"^(?P<letters>[{_LETTERS}]+)(?P<punctuation>[[:punct:]]*)$"

_PROBE_TEXT = f" It's  One\ttest,\n\n2 Éclairs for dessert?!\r\v\f( {_LETTERS}."


class WordEncoder:
    """Encodes texts as unsigned 32-bit token ids, tokenizing each distinct word only once.

    Words of Latin letters are passed directly to the tokenizer's model, which takes a third of the time
    of the full pipeline. This fast path requires a tokenizer that drops whitespace and splits letters from
    punctuation. That is checked with a probe text; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode_whole = partial(_encode_with_pipeline, tokenizer)
        self._spelling = {
            ord(letter): _normalize_and_pre_tokenize(tokenizer, letter)
            for letter in _LETTERS
        }
        self._spellings = Memo.of_each(partial(_encode_with_model, tokenizer.model))
        self._others = Memo.of_each(self._encode_whole)
        self._goes_by_word = self._encode_by_word(pa.array([_PROBE_TEXT])) == [
            self._encode_whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        return (
            self._encode_by_word(texts)
            if self._goes_by_word
            else list(map(self._encode_whole, texts.to_pylist()))
        )

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(
            dict_encoded.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        normalized = " ".join(
            letters.fill_null("").to_numpy(zero_copy_only=False)
        ).translate(self._spelling)
        token_ids = pc.binary_join_element_wise(
            self._spellings.get(pc.split_pattern([normalized], " ").flatten()),
            self._others.get(pc.coalesce(punctuation, dict_encoded.dictionary)),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                words.offsets, token_ids.take(dict_encoded.indices)
            ),
            b"",
        ).to_pylist()


def _encode_with_pipeline(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _encode_with_model(model: Model, spelling: str) -> bytes:
    return array("I", [token.id for token in model.tokenize(spelling)]).tobytes()


def _normalize_and_pre_tokenize(tokenizer: Tokenizer, letter: str) -> str:
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    normalized = letter if normalizer is None else normalizer.normalize_str(letter)
    return (
        normalized
        if pre_tokenizer is None
        else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
    )
