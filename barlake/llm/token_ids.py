"""Token ids of whole texts, by a public tokenizer file, at the speed of a lookup.

Tokenizers cut text at white space before anything else, so a text's ids are
those of its words in order.  Each worker encodes every distinct word once and
looks up the rest.
"""

from __future__ import annotations

import os
import sys
import types

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import SparkSession

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Distinct words that a worker remembers; beyond them it starts afresh.
REMEMBERED_WORDS = 1_000_000
#: Words encoded in one call, set apart by a control character.
_TOGETHER = 64
_MARK = "\x01"


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file to every executor, now and later; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def worker_encoder(name: str) -> TextEncoder:
    """This worker process's encoder for a shipped tokenizer; it outlives a task."""
    kept = sys.modules.setdefault("barlake_kept_encoders", types.ModuleType("barlake_kept_encoders"))
    if not hasattr(kept, name):
        setattr(kept, name, TextEncoder(SparkFiles.get(name)))
    return getattr(kept, name)


class TextEncoder:
    """Encodes Arrow string arrays with the tokenizer file at `path`."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.begin = self.end = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by `end_id`, and how many each text has.  Null is empty."""
        plain = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " ")
        # A full stop or comma after A-Z is a token of its own anyway; apart, words repeat more.  Other
        # letters can turn into a letter and a mark in lower case, and the mark joins what follows it.
        plain = pc.replace_substring_regex(plain, r"([A-Za-z])([.,]) ", r"\1 \2 ")
        split = pc.split_pattern(plain, " ")
        coded = split.values.dictionary_encode()
        if len(self.slots) > REMEMBERED_WORDS:
            self._forget()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        slots = list(map(self.slots.get, words))
        if None in slots:
            self._learn([w for w, slot in zip(words, slots) if slot is None])
            slots = list(map(self.slots.get, words))
        slots = np.array(slots, np.int64)[coded.indices.to_numpy()]
        begin = self.begin[slots]
        size = self.end[slots] - begin
        upto = np.concatenate([[0], np.cumsum(size)])
        sizes = np.diff(upto[split.offsets.to_numpy()])
        out = np.full(upto[-1] + len(texts), end_id, np.uint32)
        keep = np.ones(len(out), bool)
        keep[np.cumsum(sizes + 1) - 1] = False
        out[keep] = self.ids[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
        return out, sizes + 1

    def _learn(self, words: list[str]) -> None:
        # Lower case is the tokenizer's own first step; for ASCII words it is safe to take it here.
        lowered = [w.lower() if w.isascii() else w for w in words]
        fresh = list({w for w in lowered if w not in self.slots})
        plain = [w for w in fresh if _MARK not in w]
        texts = [f" {_MARK} ".join([*plain[k:k + _TOGETHER], ""])
                 for k in range(0, len(plain), _TOGETHER)]
        found = [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(
            texts, add_special_tokens=False)]
        cuts = np.flatnonzero(np.concatenate([*found, np.zeros(0, np.uint32)]) == self.mark)
        odd = [w for w in fresh if _MARK in w]
        for encoded in self.tokenizer.encode_batch_fast(odd, add_special_tokens=False):
            found.append(np.array([*encoded.ids, self.mark], np.uint32))
            cuts = np.append(cuts, sum(map(len, found)) - 1)
        used = len(self.ids)
        self.slots.update(zip([*plain, *odd], range(len(self.end), len(self.end) + len(fresh))))
        self.ids = np.concatenate([self.ids, *found])
        self.begin = np.concatenate([self.begin, used + np.concatenate([[0], cuts[:-1] + 1])[:len(cuts)]])
        self.end = np.concatenate([self.end, used + cuts])
        self.slots.update((w, self.slots[low]) for w, low in zip(words, lowered))
