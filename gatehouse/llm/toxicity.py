"""Toxicity of documents, learnt from document labels and traced to sentences.

Labels say that a document is toxic, not where. Each sentence gets a probability from the
words in it, and a document is toxic unless all its sentences are harmless: the noisy-or
1 - product(1 - p). Training fits the sentence model to the document labels through that
formula, so that it learns by itself which sentences are to blame.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gatehouse.llm.words import WORDS, Piece, mix, pieces
from gatehouse.sources.tables import read_table

#: Documents of each class that a model is trained on at most.
TRAINING_DOCUMENTS = 4000
#: Longer texts (in bytes) are scored like all others, but no model is trained on them.
TRAINING_TEXT_BYTES = 1 << 15
#: Documents scoring at least this much are predicted to be toxic.
TOXIC_SCORE = 0.3
#: Besides whole words, their first bytes tell: they stand for inflected and compound forms.
PREFIXES = (4, 6, 8)

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


class Sentences(NamedTuple):
    """Features of the sentences of a piece of the corpus."""

    feature: np.ndarray  # hashes, one row per kind of feature, one column per word
    of_word: np.ndarray  # sentence of each word
    text: np.ndarray  # text of each sentence
    start: np.ndarray  # first byte of each sentence, in the piece
    end: np.ndarray


def _sentences(piece: Piece) -> Sentences:
    """Sentences end at a full stop, exclamation or question mark or line break."""
    number = np.cumsum(_ENDS[piece.data])[piece.start] if len(piece.start) else piece.start
    first = np.flatnonzero(np.diff(number, prepend=-1))
    of_word = np.cumsum(np.diff(number, prepend=-1) != 0) - 1
    last = np.r_[first[1:], len(number)] - 1 if len(first) else first
    feature = np.stack([mix(h + np.uint64(kind))
                        for kind, h in enumerate([piece.hash, *piece.prefixes])])
    return Sentences(feature, of_word, piece.text[first], piece.start[first], piece.end[last])


class ToxicityModel:
    """Weights of the features that matter; all others weigh nothing."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features, self.weights, self.bias = features, weights, bias

    def occurrences(self, sentences: Sentences, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sentence and feature number of every occurrence of the model's features."""
        kind, word = np.nonzero(seen[sentences.feature & np.uint64(len(seen) - 1)])
        found = sentences.feature[kind, word]
        at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
        true = self.features[at] == found
        return sentences.of_word[word[true]], at[true]

    def filter(self) -> np.ndarray:
        """Marks the low bits of the features, to pass over most words at once."""
        seen = np.zeros(1 << 20, bool)
        seen[self.features & np.uint64(len(seen) - 1)] = True
        return seen

    def harmless(self, piece: Piece, seen: np.ndarray) -> tuple[Sentences, np.ndarray]:
        """The logarithm of each sentence's probability to be harmless."""
        sentences = _sentences(piece)
        logit = np.full(len(sentences.text), self.bias)
        if len(self.features):
            sentence, feature = self.occurrences(sentences, seen)
            logit += np.bincount(sentence, self.weights[feature], minlength=len(logit))
        return sentences, -np.logaddexp(0, logit)


def _document_features(sentences: Sentences, texts: np.ndarray) -> np.ndarray:
    """The distinct features of each of some texts, in one list."""
    wanted = np.isin(sentences.text[sentences.of_word], np.flatnonzero(texts))
    text = np.broadcast_to(sentences.text[sentences.of_word[wanted]], (len(sentences.feature),
                                                                       int(wanted.sum()))).ravel()
    feature = sentences.feature[:, wanted].ravel()
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (feature[1:] != feature[:-1])
    return feature[new]


def train(texts: pa.Array, toxic: np.ndarray, toxic_share: float, lift: float = 6.0,
          steps: int = 400) -> ToxicityModel:
    """Fit a model to labelled texts.

    Kept are features found in at least three toxic texts, and one more for every thousand, and
    ``lift`` times as often in toxic texts as in others. ``toxic_share`` is the share of toxic texts where the model is
    to be used; the classes are weighted to match it, whatever their shares in the sample.
    """
    cut = [(p.texts, _sentences(p)) for p in pieces(texts, WORDS, PREFIXES)]
    first = np.cumsum([0, *(n for n, _ in cut)])
    n_toxic, n_other = max(1, int(toxic.sum())), max(1, int((~toxic).sum()))
    empty = [np.zeros(0, np.uint64)]
    features, count = np.unique(np.concatenate(empty + [
        _document_features(s, toxic[a:a + n]) for a, (n, s) in zip(first, cut)]), return_counts=True)
    often = count >= 3 + n_toxic // 1000
    features, count = features[often], count[often]
    others = np.concatenate(empty + [
        f[np.isin(f, features)] for a, (n, s) in zip(first, cut)
        for f in [_document_features(s, ~toxic[a:a + n])]])
    elsewhere = np.bincount(np.searchsorted(features, others), minlength=len(features))
    features = features[count / n_toxic >= lift * (elsewhere + 1) / n_other]

    share = min(max(toxic_share, 1e-3), 0.999)
    model = ToxicityModel(features, np.zeros(len(features)), -6.0)
    if not len(features):  # nothing tells the classes apart
        return model
    weight = np.where(toxic, share / n_toxic, (1 - share) / n_other) * len(toxic)
    # Sentences with a known feature are kept one by one, the others only counted.
    seen, sentence, feature, text, plain = model.filter(), [], [], [], np.zeros(len(toxic))
    total = 0
    for a, (n, s) in zip(first, cut):
        of, which = model.occurrences(s, seen)
        active, number = np.unique(of, return_inverse=True)
        sentence.append(number + total)
        feature.append(which)
        text.append(s.text[active] + a)
        plain[a:a + n] = np.bincount(s.text, minlength=n) - np.bincount(s.text[active], minlength=n)
        total += len(active)
    sentence, feature, text = map(np.concatenate, (sentence, feature, text))

    values = np.r_[model.weights, model.bias]
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):  # Adam
        bias = values[-1]
        logit = bias + np.bincount(sentence, values[feature], minlength=total)
        harmless = (np.bincount(text, -np.logaddexp(0, logit), minlength=len(toxic))
                    - plain * np.logaddexp(0, bias))
        harmless = np.clip(harmless, -500.0, -1e-9)
        pull = weight * np.where(toxic, -1 / np.expm1(-harmless), 1.0)
        blame = pull[text] / (1 + np.exp(-logit))
        slope = np.r_[np.bincount(feature, blame[sentence], minlength=len(features))
                      + 0.05 * values[:-1], blame.sum() + (pull * plain).sum() / (1 + np.exp(-bias))]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        values = values - 0.1 * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(features, values[:-1], float(values[-1]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a quarter of all, by a hash of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on a sample of the labelled documents that are not held out.

    ``labels`` has ``doc_id, toxic``; rows with a null in either are passed over, and of
    contradicting rows the toxic one counts. The sample takes at most ``most`` documents of
    each class, by a hash of their ids, and of these the texts up to ``TRAINING_TEXT_BYTES``. Only
    they reach the session's own process, so what it holds is bounded. A document given several
    times counts once.
    """
    usable = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()
                           & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    counts = {row["toxic"]: row["count"] for row in usable.groupBy("toxic").count().collect()}
    sample = None
    for toxic in (0, 1):
        part = usable.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        sample = part if sample is None else sample.unionByName(part)
    texts = (documents.select("doc_id", "text")
             .where(F.octet_length("text") <= TRAINING_TEXT_BYTES)
             .join(F.broadcast(sample), "doc_id")
             .groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
             .select("text", "toxic").toArrow())
    return train(texts["text"].combine_chunks(), texts["toxic"].to_numpy() == 1,
                 counts.get(1, 0) / max(1, sum(counts.values())))


_SCORED = T.StructType([T.StructField("score", T.DoubleType()),
                        T.StructField("sentences", T.ArrayType(T.LongType()))])


def score_udf(model: ToxicityModel, from_score: float = TOXIC_SCORE):
    """Column function: a text's toxicity and where it lies.

    ``score`` is between 0 and 1, and 0 for a text without words. ``sentences`` holds start and
    end, in UTF-8 bytes, of every sentence that by itself reaches ``from_score``.
    """

    @F.arrow_udf(_SCORED)
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = model.filter()
        for texts in batches:
            scores, places = [np.zeros(0)], []
            for piece in pieces(texts, WORDS, PREFIXES):
                sentences, harmless = model.harmless(piece, seen)
                scores.append(-np.expm1(np.bincount(sentences.text, harmless,
                                                    minlength=piece.texts)))
                found: list[list[int]] = [[] for _ in range(piece.texts)]
                for k in np.flatnonzero(-np.expm1(harmless) >= from_score).tolist():
                    text = sentences.text[k]
                    found[text] += [int(sentences.start[k] - piece.text_start[text]),
                                    int(sentences.end[k] - piece.text_start[text])]
                places += found
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate(scores)), pa.array(places, pa.list_(pa.int64()))],
                _SCORED.names)

    return toxicity


def run_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents by a model trained on the labels that are not held out."""
    documents = read_table(spark, source_dir, "documents")
    model = fit(documents, read_table(spark, source_dir, "labels"))
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             score_udf(model)("text").alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                    F.col("found.sentences").alias("toxic_sentences")))
