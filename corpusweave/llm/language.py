"""Language identification with error-correcting output codes.

Each language has a codeword of bits. For every bit a linear classifier over
hashed character n-grams learns to tell the languages with a 1 from those with
a 0. A text gets the language whose codeword costs least, where a bit costs
the logistic loss of its classifier's answer, weighted by how right that
classifier was on texts it had not learnt from. A text whose best two codewords
cost nearly the same is flagged as ambiguous.

Training uses a sample of bounded size per language; every text is scored
whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

UNDETERMINED = "und"
BUCKETS = 4096
#: Training texts per language.
SAMPLE = 600
#: Score below which the best language counts as ambiguous.
CLEAR = 0.6
_AT_ONCE = 1 << 20

#: ASCII without its letters is white space here.
_PLAIN = {c: " " for c in range(128) if not chr(c).isalpha()}


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def ngram_profile(text: str) -> np.ndarray:
    """Damped counts of hashed 1-, 2- and 3-character runs, of length one."""
    line = np.frombuffer(f" {text} ".lower().translate(_PLAIN).encode("utf-32-le", "replace"), "<u4")
    counts = np.zeros(BUCKETS)
    for at in range(0, len(line), _AT_ONCE):
        one = line[at : at + _AT_ONCE + 2] * np.uint32(0x9E3779B1)
        two = one[:-1] * np.uint32(31) + one[1:]
        three = two[:-1] * np.uint32(0x85EBCA6B) + one[2:]
        for gram in (one, two, three):
            counts += np.bincount((gram ^ gram >> np.uint32(15)) * np.uint32(0xC2B2AE35) >> np.uint32(20), minlength=BUCKETS)
    damped = np.sqrt(counts)
    return (damped / max(np.linalg.norm(damped), 1e-9)).astype("f4")


def codewords(classes: int) -> np.ndarray:
    """A row of -1 and 1 per class. Up to seven classes use every distinct way
    to part them in two; more use random codes, the best of many draws."""
    if classes <= 7:
        columns = [[1 if c == 0 else (n >> (c - 1) & 1) * 2 - 1 for c in range(classes)] for n in range(2 ** max(classes - 1, 1) - 1)]
        return np.array(columns, "i8").T.reshape(classes, -1)
    draw, size = np.random.default_rng(0), 10 * math.ceil(math.log2(classes))
    codes = (draw.choice([-1, 1], (classes, size)) for _ in range(200))
    return min(codes, key=lambda c: (c @ c.T - size * np.eye(classes, dtype="i8")).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # n-gram buckets and a constant, by bit
    trust: np.ndarray  # of each bit; together 1

    def probabilities(self, profiles: np.ndarray) -> np.ndarray:
        """A share for each language, from the cost of its codeword."""
        answers = profiles @ self.weights[:-1] + self.weights[-1]
        cost = (np.logaddexp(0, -answers[:, None, :] * self.codes) * self.trust).sum(axis=2)
        # As many bits as there are set one language apart from another.
        share = np.exp(-(cost - cost.min(axis=1, keepdims=True)) * self.codes.shape[1] / 2)
        return share / share.sum(axis=1, keepdims=True)


def _learn(profiles: np.ndarray, bits: np.ndarray, steps: int = 300, rate: float = 20.0, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression for all bits at once, by gradient steps with momentum."""
    inputs = np.hstack((profiles, np.ones((len(profiles), 1), "f4")))
    weights = np.zeros((inputs.shape[1], bits.shape[1]), "f4")
    speed = np.zeros_like(weights)
    for _ in range(steps):
        wrong = bits / (1 + np.exp(np.clip(bits * (inputs @ weights), -30, 30)))
        speed = 0.9 * speed + rate / 10 * (inputs.T @ wrong / len(inputs) - decay * weights)
        weights += speed
    return weights


def train(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """A model of the languages that label ``texts``, from up to ``sample``
    texts of each, the same ones on every run. Rows without a label or letters
    teach nothing; without any other row there is no model."""
    rows = texts.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    rows = rows.select(F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    known = rows.select("lang", "hash").distinct()
    # Hashes are spread evenly, so the least ones lie below a bound that about
    # twice ``sample`` texts keep. Only those are ranked, however many there are.
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    place = F.col("hash") / 2.0**64 + 0.5
    low = known.join(F.broadcast(sizes), "lang").where(place * F.col("texts") <= 2 * sample + 50)
    first = Window.partitionBy("lang").orderBy("hash")
    chosen = low.select("lang", "hash", F.row_number().over(first).alias("n")).where(F.col("n") <= sample)
    profile = F.pandas_udf(lambda t: pd.Series([ngram_profile(x).astype("f2").tobytes() for x in t], dtype=object), "binary")
    # At most ``sample`` short rows for each language.
    taken = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.first("text").alias("text"))
    found = taken.select("lang", "hash", profile("text").alias("profile")).orderBy("hash").collect()
    if not found:
        return None
    languages = sorted({r["lang"] for r in found})
    codes = codewords(len(languages))
    profiles = np.stack([np.frombuffer(r["profile"], "f2").astype("f4") for r in found])
    bits = codes[[languages.index(r["lang"]) for r in found]].astype("f4")
    held = np.arange(len(found)) % 5 == 0
    trial = _learn(profiles[~held], bits[~held]) if (~held).any() else _learn(profiles, bits)
    right = ((profiles[held] @ trial[:-1] + trial[-1]) * bits[held] > 0).mean(axis=0)
    trust = np.clip(right - 0.5, 0.01, None)
    return LanguageModel(languages, codes, _learn(profiles, bits), trust / trust.sum())


def predict(model: LanguageModel | None, text: str) -> Column:
    """``language``, ``score`` (0 to 1) and ``ambiguous`` of a text column.

    Null texts and texts without a letter are ``und`` with score 0, as is every
    text where there is no model."""

    @F.pandas_udf("language string, score double, ambiguous boolean")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"language": UNDETERMINED, "score": 0.0, "ambiguous": True}, index=range(len(texts)))
            lettered = [n for n, t in enumerate(texts) if model and has_letter(t)]
            for at in range(0, len(lettered), 256):
                some = lettered[at : at + 256]
                share = model.probabilities(np.stack([ngram_profile(texts.iloc[n]) for n in some]))
                out.loc[some, "language"] = [model.languages[b] for b in share.argmax(axis=1)]
                out.loc[some, "score"] = share.max(axis=1)
                out.loc[some, "ambiguous"] = share.max(axis=1) < CLEAR
            yield out

    return decode(F.col(text))
