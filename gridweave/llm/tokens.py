"""Subword ids of whole texts, by the vocabulary file of a public tokenizer.

Only words are ever given to the tokenizer, each once as long as it is remembered: none of
its merges crosses a blank, so a text's ids are the ids of its words in order. Plain words, of
ASCII characters and Latin letters, skip its normaliser; its splitting rule is applied here.
"""

from __future__ import annotations

import functools
import json
import os
import re
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
from tokenizers import Tokenizer

#: Words, and lower-case parts of words, remembered by one Python worker: those it met first, which the frequent ones
#: are among. A word is quickly put together from its parts, so mostly parts are kept.
REMEMBERED, REMEMBERED_PARTS = 50_000, 400_000
_PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
#: The parts of plain words, one word a line; the line ends are parts too.
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ\n]+|\n")
#: Stands between the ids of two words; no id has such a byte at its end.
_BETWEEN = b"\xff" * 4


def vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes UTF-8 texts with a word-end vocabulary, as little-endian unsigned 32-bit ids."""

    def __init__(self, text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(text)
        rules = json.loads(text)
        rules |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "WhitespaceSplit"}, {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
        self.parts = Tokenizer.from_str(json.dumps(rules))
        vocab = rules["model"]["vocab"]
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        self.ends[[i for token, i in vocab.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {b"": b""}
        self.known_parts: dict[str, bytes] = {"\n": _BETWEEN}

    def _ids_of_parts(self, parts: list[str]) -> list[bytes]:
        found = list(map(self.known_parts.get, parts))
        new = list(dict.fromkeys(part for part, ids in zip(parts, found) if ids is None))
        if not new:
            return found
        learned: dict[str, bytes] = {}
        for at in range(0, len(new), 2000):
            block = new[at: at + 2000]
            ids = np.array(self.parts.encode_batch_fast([" ".join(block)], add_special_tokens=False)[0].ids, np.uint32)
            cuts = (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
            data = ids.tobytes()
            learned.update(zip(block, (data[i:j] for i, j in zip([0, *cuts], cuts)), strict=True))
        self.known_parts.update(islice(learned.items(), max(0, REMEMBERED_PARTS - len(self.known_parts))))
        return [learned[part] if ids is None else ids for part, ids in zip(parts, found)]

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        texts = b"\n".join(words).decode("utf-8", "replace").split("\n")
        plain = [_PLAIN.fullmatch(text) is not None and "<|" not in text for text in texts]
        parts = _PARTS.findall("\n".join(compress(texts, plain)).lower())
        of_plain = iter(b"".join(self._ids_of_parts(parts)).split(_BETWEEN))
        others = self.whole.encode_batch([text for text, is_plain in zip(texts, plain) if not is_plain], add_special_tokens=False)
        of_others = (np.array(found.ids, np.uint32).tobytes() for found in others)
        return [next(of_plain if is_plain else of_others) for is_plain in plain]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text. Each distinct word is looked up once."""
        split = pa.compute.ascii_split_whitespace(pa.array(texts, pa.binary()).view(pa.string()))
        distinct = split.values.dictionary_encode()
        words = distinct.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        if new:
            learned = self._ids_of_words(new)
            self.known.update(islice(zip(new, learned), max(0, REMEMBERED - len(self.known))))
            rest = iter(learned)
            found = [next(rest) if ids is None else ids for ids in found]
        ids = pa.array(found, pa.large_binary()).take(distinct.indices)
        if not len(ids):
            return [b""] * len(texts)
        _, ends, data = ids.buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        data = memoryview(data or b"")
        return [data[i:j].tobytes() for i, j in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=1)
def word_encoder(text: str) -> WordEncoder:
    """The encoder of a vocabulary, kept with the words it remembers for the next task of a Python worker."""
    return WordEncoder(text)
