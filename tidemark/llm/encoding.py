"""Encoding texts with a trained byte-pair vocabulary, and decoding them again.

A long text is halved until its pieces are short.  All pieces are encoded on
their own and then joined pair by pair: a window around the join is encoded
anew and widened until it begins and ends with what the two sides have there.
From there on outwards nothing can change, because no token reaches across a
blank, so the result is exactly that of encoding the whole text.

Within a long stretch without a blank, such as encoded data or scripts that do
not separate words, the same is done with single tokens: byte-pair encoding is
decided by pairs of neighbours.

Most words of a corpus are known ones.  Each is encoded once and then looked up.
Where only ids are wanted, the new words of many texts are encoded together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

#: Texts longer than this many characters are encoded in halves.
LONG_TEXT = 4096
#: Stretches without a blank from this many characters on are encoded in halves.
LONG_STRETCH = 4096
#: Pieces of a halved word have at most this many characters.
PIECE = 512
#: Texts are encoded in batches of about this many characters.
BATCH = 1 << 20
#: Words and what is written for them are remembered until they have this many characters in all, with 16 more for each.
REMEMBERED = 12 << 20

#: The settings of a tokenizer that ignores case and cuts words into runs of letters, single digits and runs of signs.
CASELESS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}
#: Words of ASCII signs and Western European letters, and how such a tokenizer cuts them once they are in lower case.
_WESTERN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_WESTERN_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]| |[^ a-z0-9ß-öø-ÿ]+")
#: Stands between words among packed token ids, which are all smaller.
_BETWEEN = b"\xff" * 4
#: So many parts of words are encoded as one text.
_PARTS_A_TEXT = 1000


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be seen, else one from U+0100 on."""
    seen = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in seen else next(hidden)) for b in range(256)]


class Words(dict):
    """A number for every word met so far, and behind each number the token ids as 32-bit numbers."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.ids, self.characters = encode, [], 0

    def __missing__(self, word: str) -> int:
        self.ids.append(self.encode(word))
        self.characters += len(word) + 16
        number = self[word] = len(self.ids) - 1
        return number


class WordIds(dict):
    """The token ids of every word met so far, as 32-bit numbers."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.characters = encode, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        self.add([word], [ids])
        return ids

    def add(self, words: list[str], ids: list[bytes]) -> None:
        """Remember the ids of some new words."""
        self.update(zip(words, ids))
        self.characters += sum(map(len, words)) + 16 * len(words)


class Encoder:
    """A tokenizer read from a ``tokenizers`` JSON file, which encodes long texts in halves and known words once."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            self.settings = json.load(file)
        self.tokenizer = Tokenizer.from_str(json.dumps(self.settings | {"truncation": None, "padding": None}))
        self.forget()

    def forget(self) -> None:
        """Start with no known words."""
        encode = self._encode_word if self._splits_at_blanks else self._encode_plainly
        self.words, self.word_ids = Words(encode), WordIds(encode)
        self._written: dict[Callable, list] = {}

    def close(self) -> None:
        """Free all memory; a Python worker goes on to other tasks, which need it."""
        self.__dict__.clear()
        pa.default_memory_pool().release_unused()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text, without added special tokens."""
        return [array("i", self.packed(self.numbers(t))).tolist() for t in texts]

    def numbers(self, text: str) -> list[int]:
        """The text as numbers of ``words``."""
        return self._looked_up(self._pieces(text), self.words.__getitem__)

    def packed_texts(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of each text as 32-bit numbers; the new words of all texts are encoded together."""
        texts = list(map(self._pieces, texts))
        self._learn({word for pieces in texts for words in pieces for word in words})
        for pieces in texts:
            yield b"".join(self._looked_up(pieces, self.word_ids.__getitem__))

    def _learn(self, words: set[str]) -> None:
        """Encode all new Western words together for ``word_ids``, which takes less time than one by one."""
        if not (self._splits_at_blanks and self._caseless and self._ends_words is not None):
            return
        words = [w for w in words if w not in self.word_ids and len(w) < LONG_STRETCH and "<|" not in w
                 and (w.isascii() and w.isprintable() or _WESTERN.fullmatch(w))]
        if not words:
            return
        parts = _WESTERN_PARTS.findall(" ".join(words).lower())
        different = list({*parts} - {" "})
        ids = {" ": _BETWEEN, **dict(zip(different, self._encode_parts(different)))}
        self.word_ids.add(words, b"".join(map(ids.__getitem__, parts)).split(_BETWEEN))

    def _encode_parts(self, parts: list[str]) -> Iterator[bytes]:
        """The token ids of each part: one text holds many, and the last token of each part ends a word."""
        spelled = [p if p.isascii() else _spelled_in_bytes(p) for p in parts]
        texts = [" ".join(spelled[i:i + _PARTS_A_TEXT]) for i in range(0, len(spelled), _PARTS_A_TEXT)]
        for encoded in self._at_spaces.encode_batch_fast(texts, add_special_tokens=False):
            ids = np.array(encoded.ids, np.int32)
            packed, start = ids.tobytes(), 0
            for end in (4 * np.flatnonzero(self._ends_words[ids]) + 4).tolist():
                yield packed[start:end]
                start = end

    @cached_property
    def _at_spaces(self) -> Tokenizer:
        """The merges alone, for parts of words with spaces between them."""
        merges = Tokenizer(self.tokenizer.model)
        merges.pre_tokenizer = WhitespaceSplit()
        return merges

    @cached_property
    def _ends_words(self) -> np.ndarray | None:
        """For each token id whether it ends a word; None if some words could end in another token."""
        vocabulary, end = self.settings["model"]["vocab"], self._word_end
        if not end or not all(b in vocabulary and b + end in vocabulary for b in _LETTERS):
            return None
        ends = np.zeros(max(vocabulary.values()) + 1, bool)
        ends[[number for token, number in vocabulary.items() if token.endswith(end)]] = True
        return ends

    def packed(self, numbers: list[int]) -> bytes:
        """The token ids of numbered words as 32-bit numbers."""
        return b"".join(map(self.words.ids.__getitem__, numbers))

    def written(self, numbers: list[int], write: Callable[[Encoder, list[int]], str]) -> str:
        """The text that ``write`` makes of the token ids of numbered words, one by one; remembered like the words."""
        known = self._written.setdefault(write, [])
        for ids in self.words.ids[len(known):]:
            known.append(write(self, array("i", ids).tolist()))
            self.words.characters += len(known[-1]) + 16
        return "".join(map(known.__getitem__, numbers))

    def _pieces(self, text: str) -> list[list[str]]:
        """The words of a text; those of a long one by pieces of about equal length, which may cut words."""
        if not self._splits_at_blanks:
            return [[text] if text else []]
        if len(text) > LONG_TEXT:
            count = 1 << ((len(text) - 1) // LONG_TEXT).bit_length()
            bounds = [len(text) * i // count for i in range(count + 1)]
            pieces = [_at_blanks(text[a:b]) for a, b in zip(bounds, bounds[1:])]
            if all(len(words) > 1 for words in pieces):  # else a long stretch without a blank, which has its own halves
                return pieces
        return [_at_blanks(text)]

    def _looked_up(self, pieces: list[list[str]], look_up: Callable[[str], int | bytes]) -> list:
        """What ``look_up`` gives for each word of a text, whose pieces are joined pair by pair."""
        runs = [(words, list(map(look_up, words))) for words in pieces]
        while len(runs) > 1:
            runs = [self._join_texts(*runs[i], *runs[i + 1], look_up) for i in range(0, len(runs), 2)]
        return runs[0][1]

    def _join_texts(self, left: list[str], left_numbers: list, right: list[str], right_numbers: list,
                    look_up: Callable[[str], int | bytes]) -> tuple[list[str], list]:
        width = 1
        while True:
            a, b = left[-width:], right[:width]
            window = (" ".join(a) + " ".join(b)).split(" ")
            numbers = list(map(look_up, window))
            if ((len(a) == len(left) or numbers[0] == left_numbers[-width])
                    and (len(b) == len(right) or numbers[-1] == right_numbers[width - 1])):
                left[-width:], left_numbers[-width:] = window, numbers
                left += right[width:]
                left_numbers += right_numbers[width:]
                return left, left_numbers
            width *= 2

    def _encode_plainly(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Token ids of what stands between two blanks."""
        if len(word) >= LONG_STRETCH:
            return array("i", self._encode_stretch(word)).tobytes()
        if not self._caseless or "<|" in word or not _WESTERN.fullmatch(word):
            return self._encode_plainly(word) if word else b""
        return b"".join(map(self._part, _WESTERN_PARTS.findall(word.lower())))

    @cached_property
    def _part(self) -> Callable[[str], bytes]:
        model = self.tokenizer.model

        def encode(part: str) -> bytes:
            if not part.isascii():
                part = _spelled_in_bytes(part)
            return array("i", [token.id for token in model.tokenize(part)]).tobytes()

        return lru_cache(1 << 17)(encode)

    @cached_property
    def _caseless(self) -> bool:
        added = all(t["content"].startswith("<|") for t in self.settings["added_tokens"])
        return added and all(self.settings[k] == v for k, v in CASELESS.items())

    def decoded(self, ids: list[int]) -> str:
        """The text of some ids, special tokens included."""
        return self.tokenizer.decode(ids, skip_special_tokens=False)

    @cached_property
    def _splits_at_blanks(self) -> bool:
        """Whether words can be encoded and decoded one by one.

        No token may reach across a blank or depend on what is beyond it, and
        decoding must do no more than put spaces between tokens.
        """
        one, two = (self._encode_plainly(t) for t in ("a", "a \n a"))
        model = self.settings["model"]
        return two == one + one and model["type"] == "BPE" and not model.get("dropout") and not self.settings["decoder"]

    @cached_property
    def _inner(self) -> Tokenizer:
        """The merges alone, for pieces that do not end a word."""
        return self._merges_only(None)

    @cached_property
    def _ending(self) -> Tokenizer:
        """The merges alone, for pieces that end a word."""
        return self._merges_only(self._word_end)

    @cached_property
    def _word_end(self) -> str | None:
        return self.settings["model"].get("end_of_word_suffix")

    def _merges_only(self, word_end: str | None) -> Tokenizer:
        model = self.settings["model"] | {"end_of_word_suffix": word_end}
        bare = {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "decoder": None, "added_tokens": []}
        return Tokenizer.from_str(json.dumps(self.settings | bare | {"model": model, "truncation": None, "padding": None}))

    def _encode_stretch(self, stretch: str) -> list[int]:
        added = {t["content"]: t["id"] for t in self.settings["added_tokens"]}
        parts = re.split(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})", stretch) if added else [stretch]
        out = []
        for part in parts:
            if part in added:
                out.append(added[part])
                continue
            if self.tokenizer.normalizer:
                part = self.tokenizer.normalizer.normalize_str(part)
            words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)] if self.tokenizer.pre_tokenizer else [part]
            short = iter(self._ending.encode_batch_fast([w for w in words if len(w) <= PIECE]))
            for word in words:
                out += next(short).ids if len(word) <= PIECE else self.encode_word(word)
        return out

    def encode_word(self, word: str) -> list[int]:
        """Encode one long word: halve it, encode all pieces together, and join them pair by pair."""
        count = 1 << max(0, (len(word) - 1) // PIECE).bit_length()
        bounds = [len(word) * i // count for i in range(count + 1)]
        pieces = [word[a:b] for a, b in zip(bounds, bounds[1:])]
        runs = [e.ids for e in self._inner.encode_batch_fast(pieces[:-1])] + [self._ending.encode(pieces[-1]).ids]
        while len(runs) > 1:
            runs = [self._join(runs[i], runs[i + 1], i + 2 == len(runs)) for i in range(0, len(runs), 2)]
        return runs[0]

    def _join(self, left: list[int], right: list[int], ends_word: bool) -> list[int]:
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            whole = len(b) == len(right)
            ending = ends_word and whole
            window = (self._ending if ending else self._inner).encode(self._spelled(a + b, ending)).ids
            if (len(a) == len(left) or window[0] == a[0]) and (whole or window[-1] == b[-1]):
                return left[:len(left) - len(a)] + window + right[len(b):]
            width *= 2

    def _spelled(self, ids: list[int], ending: bool) -> str:
        text = "".join(map(self._inner.id_to_token, ids))
        return text.removesuffix(self._word_end) if ending and self._word_end else text


_LETTERS = byte_letters()


def _spelled_in_bytes(part: str) -> str:
    return "".join(map(_LETTERS.__getitem__, part.encode()))


def _at_blanks(text: str) -> list[str]:
    return text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")


def _as_text(_: Encoder, ids: list[int]) -> str:
    return "".join(f" {i}" for i in ids)


def _as_decoded(encoder: Encoder, ids: list[int]) -> str:
    return " " + encoder.decoded(ids) if ids else ""


def encoder_of(path: str | None = None) -> Encoder:
    """The encoder of a file, by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return Encoder(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_arrays(encoder: Encoder, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The token ids of each text as an array of 32-bit numbers; a null text is an empty one."""
    for batch in _in_batches(texts):
        if encoder.word_ids.characters > REMEMBERED:
            encoder.forget()
        for ids in encoder.packed_texts(batch):
            yield np.frombuffer(ids, np.int32)


def _in_batches(texts: Iterable[str | None]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        held.append(text or "")
        size += len(held[-1])
        if size >= BATCH:
            yield held
            held, size = [], 0
    yield held


def encode_documents(docs: DataFrame, tokenizer: str | None = None, doc_id: str = "doc_id", text: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Token ids of every text, and digests of the ids and of the text decoded from them.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file that every
    executor can open; by default ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names there.  Returns ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the decimal ids joined by single spaces),
    ``decoded_sha256`` and, ``with_ids``, ``ids``.  A null text is an empty
    one.  Repeated rows are each encoded; other columns are ignored; an empty
    table gives an empty one.  A text is held in memory whole.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            rows, start, size = [], 0, 0
            for number, value in enumerate(batch[text], 1):
                if encoder.words.characters > REMEMBERED:
                    encoder.forget()
                numbers = encoder.numbers(value.as_py() or "")
                line = encoder.written(numbers, _as_text)[1:]
                decoded = encoder.written(numbers, _as_decoded)[1:]
                ids = encoder.packed(numbers) if with_ids else b""
                rows.append((line.count(" ") + bool(line), _sha256(line), _sha256(decoded), ids))
                size += len(line)
                if size >= BATCH or number == len(batch):
                    counts, ids_sha256, decoded_sha256, ids = zip(*rows)
                    columns = [batch[doc_id][start:number], pa.array(counts, pa.int64()), pa.array(ids_sha256), pa.array(decoded_sha256)]
                    if with_ids:
                        flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                        columns.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), flat))
                    yield pa.RecordBatch.from_arrays(columns, names)
                    rows, start, size = [], number, 0
        encoder.close()

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", *["ids"] * with_ids]
    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
