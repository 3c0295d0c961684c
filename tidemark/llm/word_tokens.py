"""Fast exact token ids for vocabularies with word ends and for byte-level ones.

Texts repeat most of their words, so each stretch between white space is encoded once for all
the texts given together, and its ids are then copied to wherever it stands. The stretches are
split and merged all at once by the byte-pair merger of tiktoken: a byte that ends each word
stands for the vocabulary's word-end mark.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

# Ends a word in texts handed to the merger; texts that hold it take the library's own way.
END = "\x01"
# Characters whose lower case and composed form need no further tables.
SIMPLE_TEXT = "[ -~¡-¬®-į]*"
SIMPLE = re.compile(SIMPLE_TEXT).fullmatch
# Rules that the fast way follows: compose, turn white space into spaces, lower-case; then split
# into words by a pattern and spell them as bytes. Other vocabularies take the library's way.
NORMAL_FORM = ["NFC", "Replace", "Lowercase"]
WORDS = ["Split", "ByteLevel"]


@cache
def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes in order for the
    characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


def token_bytes(token: str) -> bytes:
    """The bytes that a token of a byte-level vocabulary spells."""
    letters = byte_letters()
    return bytes(letters[c] for c in token)


def plain_rules(spec: dict) -> regex.Pattern | None:
    """The pattern that finds words in lower-cased texts of simple characters, if the rules of a
    tokenizer definition come down to that."""
    rules = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", ())]
    split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", ())
    if rules == NORMAL_FORM and [x["type"] for x in split] == WORDS:
        return regex.compile(split[0]["pattern"]["Regex"])
    return None


def _lists(ends: np.ndarray, ids: np.ndarray) -> pa.ListArray:
    """Lists of ids that lie one after another and end at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))


class WordTokens:
    """Encoder of a tokenizer definition (the text of its JSON file) whose words end in a mark.

    Ids are those of the tokenizers library without special tokens added; special tokens that
    stand in a text get their own ids.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(definition)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix")
        if not self.suffix:
            raise ValueError("the vocabulary marks no word ends, so its words can hold spaces")
        self.special = [t["content"] for t in spec.get("added_tokens", ())]
        self.word, self.merger = plain_rules(spec), None
        if self.word:
            letters, ranks = byte_letters(), {}
            for token, i in model["vocab"].items():
                ends = token.endswith(self.suffix) and token != self.suffix
                ranks[bytes(letters[c] for c in token.removesuffix(self.suffix if ends else "")) + END.encode() * ends] = i
            self.stop = ranks[b"\n"]
            self.merger = tiktoken.Encoding("words", pat_str=f"[^ {END}\n]+{END}|\n", mergeable_ranks=ranks, special_tokens={})

    def _spell(self, pieces: pa.StringArray) -> pa.ListArray:
        """Ids of stretches of text without white space."""
        simple = np.full(len(pieces), self.merger is not None)
        for rule in [pc.match_substring_regex(pieces, f"^{SIMPLE_TEXT}$"), *(pc.invert(pc.match_substring(pieces, s)) for s in self.special)]:
            simple &= rule.to_numpy(zero_copy_only=False)
        texts = pieces.to_numpy(zero_copy_only=False)
        found = []
        if simple.any():
            marked = self.word.sub(rf"\g<0>{END}", "\n".join([*texts[simple], ""]).lower())
            ids = np.array(self.merger.encode_ordinary(marked), np.int32)
            ends = np.flatnonzero(ids == self.stop)
            found.append(_lists(ends - np.arange(len(ends)), ids[ids != self.stop]))
        if not simple.all():
            others = [x.ids for x in self.library.encode_batch_fast(texts[~simple].tolist(), add_special_tokens=False)]
            found.append(_lists(np.cumsum([len(x) for x in others]), np.concatenate(others).astype(np.int32)))
        row = np.empty(len(pieces), np.int64)
        row[np.argsort(~simple, kind="stable")] = np.arange(len(pieces))
        return pa.concat_arrays(found).take(pa.array(row)) if found else _lists([], np.empty(0, np.int32))

    def encode(self, texts: pa.StringArray | list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts (null: empty)."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        pieces = split.flatten().dictionary_encode()
        ids = self._spell(pieces.dictionary).take(pieces.indices)
        ends = ids.offsets.to_numpy()[split.offsets.to_numpy()[1:]]
        return np.split(ids.values.to_numpy(), ends)[:-1]
