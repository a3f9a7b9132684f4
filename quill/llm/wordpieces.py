"""Token ids of many texts at once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_BYTES = 8 << 20  # text that is encoded at once; a longer text is one of its own
# Texts of these characters need no normalising but lower-casing, and split into runs of
# letters, single digits and runs of signs.
PLAIN = r"^[\t\n\f\r !-&(-~À-ÖØ-öø-ÿ]*$"
DIGIT_OR_SIGNS = r"([0-9]|[^\sa-zß-öø-ÿ0-9]+)"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def ids_and_texts(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of ``docs``; a missing text is an empty one."""
    text = F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))


def texts_by_size(batches, most: int = TEXT_BYTES):
    """The ids and texts of Arrow batches in slices of about ``most`` bytes of text each."""
    for batch in batches:
        doc, texts = batch.columns
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(ends, most + (ends[at - 1] if at else 0), "right")))
            yield doc[at:end].to_pylist(), texts[at:end]
            at = end
            pa.default_memory_pool().release_unused()  # executors share their memory with other stages


class TextEncoder:
    """Ids of whole texts from a byte-level, lower-casing tokenizer that drops white space.

    The distinct runs of many texts are encoded once, and Arrow puts their ids in the place
    of each run. Nothing is kept from one call to the next, so memory is bounded by the texts
    given at once. Texts with apostrophes or other alphabets go through the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import WhitespaceSplit

        self.path = path
        self.by_run = Tokenizer.from_file(path)
        self.by_run.normalizer = None
        self.by_run.pre_tokenizer = WhitespaceSplit()
        self.ends = self.marked(lambda token: token.endswith("</w>"))
        self.letters = byte_letters()

    @cached_property
    def whole(self):
        """The tokenizer as it is, which most data never needs."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def marked(self, chosen: Callable[[str], bool]) -> np.ndarray:
        """For each id whether its token is ``chosen``."""
        marks = np.zeros(self.by_run.get_vocab_size() + 1, bool)
        vocabulary = self.by_run.get_vocab()
        marks[[i for token, i in vocabulary.items() if chosen(token)]] = True
        return marks

    def ids(self, texts: pa.Array):
        """For each text (missing: empty) its ids, as an array of 32-bit integers."""
        texts = texts.fill_null("")
        plain = pc.and_not(pc.match_substring_regex(texts, PLAIN), pc.match_substring(texts, "<|"))
        runs = pc.replace_substring_regex(pc.utf8_lower(texts.filter(plain)), DIGIT_OR_SIGNS, r" \1 ")
        runs = pc.ascii_split_whitespace(runs)
        codes = runs.flatten().dictionary_encode()
        ids = self._of_runs(codes.dictionary.to_numpy(zero_copy_only=False).tolist()).take(codes.indices)
        ends = ids.offsets.to_numpy()[runs.offsets.to_numpy()]
        flat = ids.flatten().to_numpy()
        done = map(flat.__getitem__, map(slice, ends[:-1], ends[1:]))
        others = texts.filter(pc.invert(plain)).to_pylist()
        others = iter(self.whole.encode_batch_fast(others, add_special_tokens=False) if others else ())
        for is_plain in plain.to_pylist():
            yield next(done) if is_plain else np.array(next(others).ids, np.uint32)

    def _of_runs(self, runs: list[str]) -> pa.ListArray:
        """The ids of each run; an empty one has none."""
        spelled = [r if r.isascii() else r.encode().decode("latin-1").translate(self.letters) for r in runs]
        some = [" ".join(spelled[i : i + 1000]) for i in range(0, len(runs), 1000)]
        codes = self.by_run.encode_batch_fast(some, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(c.ids, np.uint32) for c in codes)])
        ends = np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])
        nth = np.cumsum([0] + [r != "" for r in runs])
        return pa.ListArray.from_arrays(pa.array(ends[nth], pa.int32()), pa.array(ids))
