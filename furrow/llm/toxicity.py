"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., 2019).

Abuse often names a group, so a plain classifier learns to reject every mention of it. Here each
labelled sentence with an identity term is paired with copies in which the term is swapped, and the
difference of their logits is penalised. The model is a logistic regression over the words and word
beginnings that the labels single out, and it scores whole texts where they lie.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    size,
    udf,
    xxhash64,
)

from furrow.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    bounded_slices,
    get_list_offsets,
    map_batches,
    sizes_to_offsets,
    releasing_memory,
)
from furrow.llm.corpus import select_id_and_text, sanitise_text
from furrow.llm.words import make_word_mapper
from furrow.session import limit_arrow_batches, materialise

THRESHOLD = 0.5

# Names of groups. Those in one row can stand in for each other in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "arab",
        "african",
        "european",
        "mexican",
        "chinese",
    ),
    ("asians", "latinos", "arabs", "africans", "europeans", "mexicans", "americans"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)

_PREFIX_LENGTHS = range(3, 9)
_SENTENCE_END = re.compile(r"[.!?\n]+")
# While terms are chosen, repeats within one text count up to this many times.
_VOTES_PER_TEXT = 4
# The constant feature is large so that the L1 penalty all but spares its weight.
_BIAS = 10.0
_EXAMPLES_SCHEMA = (
    "label double, weight double, terms array<int>, amounts array<double>"
)


@dataclass(frozen=True)
class TrainingSettings:
    """How a classifier is fitted.

    Attributes:
        max_examples: at most so many labelled documents are used, chosen by a hash of their ids.
        max_terms: the size of the vocabulary.
        pairing: the penalty on a changed logit, relative to the loss on one label; 0 turns it off.
        sparsity: the L1 penalty, in the same unit.
    """

    max_examples: int = 20_000
    max_terms: int = 1024
    pairing: float = 4.0
    sparsity: float = 0.3
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class Vocabulary:
    """The terms that a model looks at, and the log odds that scale each one's counts."""

    terms: list[str]
    scales: np.ndarray

    @property
    def width(self) -> int:
        """The number of features: the terms, the text's length and a constant."""
        return len(self.terms) + 2

    def featuriser(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """A function from texts to a sparse matrix, as `row * width + feature` and values."""
        known = pa.array(self.terms, pa.string())

        def known_terms(words: pa.Array) -> pa.ListArray:
            terms = _extract_terms(words)
            numbers = pc.index_in(terms.flatten(), known)
            offsets = sizes_to_offsets(np.asarray(numbers.is_valid()))[
                get_list_offsets(terms)
            ]
            return to_list_array(offsets, numbers.drop_null())

        def featurise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            found = read(texts)
            rows = found.value_parent_indices().to_numpy()
            terms = found.flatten().to_numpy()
            cells, counts = np.unique(rows * self.width + terms, return_counts=True)
            amounts = np.log1p(counts) * self.scales[cells % self.width]
            ends = np.arange(1, len(texts) + 1) * self.width
            lengths = np.log1p(pc.binary_length(texts).to_numpy() / 1000)
            return (
                np.concatenate([cells, ends - 2, ends - 1]),
                np.concatenate([amounts, lengths, np.full(len(texts), _BIAS)]),
            )

        read = make_word_mapper(known_terms)
        return featurise


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with the numbers of labels and of swapped sentences it learned from.

    A null text is scored as an empty one, and a text of any length is read in full. Every row gets
    a score that depends on its text alone, so null or repeated ids and other columns do not matter.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    n_examples: int
    n_pairs: int

    def score(self, text: Column) -> Column:
        """The probability that a non-null text is toxic."""

        @arrow_udf("double")
        @releasing_memory
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            featurise = self.vocabulary.featuriser()
            for texts in batches:
                logits = [np.empty(0)]
                for part in bounded_slices([pa.record_batch({"text": texts})]):
                    cells, amounts = featurise(part["text"])
                    rows, features = np.divmod(cells, self.vocabulary.width)
                    logits.append(np.bincount(rows, amounts * self.weights[features]))
                yield pa.array(np.exp(-np.logaddexp(0, -np.concatenate(logits))))

        return toxicity(text)

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """`doc_id`, `score` and `predicted` (1 from `THRESHOLD` on, else 0) for every row."""
        limit_arrow_batches(docs.sparkSession, SLICE_BYTES)
        scored = select_id_and_text(docs).select(
            "doc_id", self.score(col("text")).alias("score")
        )
        return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """The rows that score below `THRESHOLD`, unchanged."""
        limit_arrow_batches(docs.sparkSession, SLICE_BYTES)
        return docs.where(self.score(sanitise_text()) < THRESHOLD)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a classifier to the `toxic` column of `labels`, which is joined to `docs` by `doc_id`.

    Labels other than 0 and 1 and null ids are ignored. An id counts once: as toxic if any of its
    labels says so, with the least of its texts. Without labels, the model rejects nothing.
    """
    verdicts = (
        labels.where(col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(col("toxic").cast("int")).alias("label"))
    )
    sample = verdicts.orderBy(xxhash64("doc_id")).limit(settings.max_examples)
    texts = select_id_and_text(docs).join(broadcast(sample), "doc_id")
    labelled = materialise(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

    vocabulary = _select_vocabulary(labelled, settings.max_terms)
    examples = materialise(_build_training_examples(labelled, vocabulary, settings))
    n_examples = labelled.count()
    n_pairs = (examples.count() - n_examples) // 2
    weights = _fit_logistic_regression(examples, vocabulary.width, settings.sparsity)
    return ToxicityModel(vocabulary, weights, n_examples, n_pairs)


class IdentitySwapper:
    """Makes the counterfactual copies of the sentences that name a group."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        self._peers = {
            term.lower(): [*terms[place + 1 :], *terms[:place]]
            for terms in identity_terms
            for place, term in enumerate(terms)
            if len(terms) > 1
        }
        self.pattern = rf"(?i)\b({'|'.join(map(re.escape, self._peers))})\b"
        self._mention = re.compile(self.pattern)

    def swaps(self, text: str) -> Iterator[tuple[str, list[str]]]:
        """Each such sentence, with copies in which every term takes each of its peers in turn."""
        for sentence in _SENTENCE_END.split(text):
            parts = self._mention.split(sentence)
            peers = [self._peers.get(term.lower(), [term]) for term in parts[1::2]]
            copies = []
            for turn in range(max(map(len, peers), default=0)):
                parts[1::2] = [terms[turn % len(terms)] for terms in peers]
                copies.append("".join(parts))
            if copies:
                yield sentence, copies


def _extract_terms(words: pa.Array) -> pa.ListArray:
    """Each word, closed by a space, and its beginnings, which its inflections share."""
    forms = [pc.binary_join_element_wise(words, " ", "")]
    forms += [pc.utf8_slice_codeunits(words, 0, length) for length in _PREFIX_LENGTHS]
    has_form = pc.utf8_length(words).to_numpy()[:, None] >= [0, *_PREFIX_LENGTHS]
    word, form = np.nonzero(has_form)
    terms = pa.concat_arrays(forms).take(form * len(words) + word)
    return to_list_array(sizes_to_offsets(has_form.sum(axis=1)), terms)


def _select_vocabulary(labelled: DataFrame, max_terms: int) -> Vocabulary:
    """The terms of two or more toxic texts that lean most surely to the toxic side, by G-test."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = make_word_mapper(_extract_terms)
        # Every word is several terms here, so slices are smaller than usual.
        for batch in bounded_slices(batches, limit=1 << 20):
            found = read(batch["text"])
            coded = found.flatten().dictionary_encode()
            width = len(coded.dictionary)
            cells = (
                found.value_parent_indices().to_numpy() * width
                + coded.indices.to_numpy()
            )
            cells, counts = np.unique(cells, return_counts=True)
            rows, terms = np.divmod(cells, max(width, 1))
            votes, toxic = (
                np.minimum(counts, _VOTES_PER_TEXT),
                batch["label"].to_numpy()[rows],
            )
            sums = [
                np.bincount(terms, part, width)
                for part in (toxic, votes * toxic, votes)
            ]
            columns = [
                coded.dictionary,
                *(pa.array(part, pa.float64()) for part in sums),
            ]
            yield pa.record_batch(columns, ["term", "toxic_texts", "toxic", "votes"])

    schema = "term string, toxic_texts double, toxic double, votes double"
    counts = materialise(
        map_batches(labelled, count, schema)
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("toxic_texts", "toxic", "votes")))
    )
    share = counts.agg(F.sum("toxic") / F.sum("votes")).first()[0]
    if share in (None, 0, 1):
        return Vocabulary([], np.empty(0))
    toxic, votes = col("toxic"), col("votes")
    clean = votes - toxic
    evidence = toxic * log(toxic / votes / share) + coalesce(
        clean * log(clean / votes / (1 - share)), lit(0)
    )
    chosen = (
        counts.where((col("toxic_texts") > 1) & (toxic > votes * share))
        .orderBy(evidence.desc(), "term")
        .limit(max_terms)
        .select(
            "term", log((toxic / share + 2) / (clean / (1 - share) + 2)).alias("scale")
        )
        .toArrow()
    )
    return Vocabulary(chosen["term"].to_pylist(), chosen["scale"].to_numpy())


def _build_training_examples(
    labelled: DataFrame, vocabulary: Vocabulary, settings: TrainingSettings
) -> DataFrame:
    """The labelled texts as features, and two examples for each counterfactual pair.

    Both hold the difference of the pair's features, one with each label. If d is the difference of
    the logits, their losses add up to 2 log(2 cosh(d / 2)), a smooth form of the penalty |d|.
    """

    def as_examples(
        labels, weights, cells: np.ndarray, amounts: np.ndarray
    ) -> pa.RecordBatch:
        cells, places = np.unique(cells, return_inverse=True)
        amounts = np.bincount(places, amounts)
        rows, features = np.divmod(cells[amounts != 0], vocabulary.width)
        offsets = np.searchsorted(rows, np.arange(len(weights) + 1))
        return pa.record_batch(
            {
                "label": np.broadcast_to(labels, len(weights)).astype(float),
                "weight": weights,
                "terms": to_list_array(offsets, features.astype(np.int32)),
                "amounts": to_list_array(offsets, amounts[amounts != 0]),
            }
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurise = vocabulary.featuriser()
        swapper = IdentitySwapper(settings.identity_terms)
        for batch in bounded_slices(batches):
            texts = batch["text"]
            yield as_examples(
                batch["label"].to_numpy(), np.ones(len(batch)), *featurise(texts)
            )
            naming = texts.filter(
                pc.match_substring_regex(texts, swapper.pattern)
            ).to_pylist()
            pairs = [
                (sentence, copy, settings.pairing / len(copies))
                for text in naming
                for sentence, copies in swapper.swaps(text)
                for copy in copies
            ]
            if pairs and settings.pairing:
                sentences, copies, weights = map(pa.array, zip(*pairs))
                (cells, amounts), (swapped, less) = featurise(sentences), featurise(
                    copies
                )
                difference = np.append(cells, swapped), np.append(amounts, -less)
                yield from (
                    as_examples(label, weights, *difference) for label in (0, 1)
                )

    return map_batches(labelled, build, _EXAMPLES_SCHEMA)


def _fit_logistic_regression(
    examples: DataFrame, width: int, sparsity: float
) -> np.ndarray:
    """The weights of a logistic regression. It has no intercept, which a difference must lack."""
    # An empty text is clean. A row of zeros changes no gradient, but without it MLlib would drop
    # the constant feature for having no variance.
    fixed = {"label": [0.0] * 2, "weight": [1.0] * 2, "terms": [[width - 1], []]}
    fixed = pa.table(fixed | {"amounts": [[_BIAS], []]})
    examples = examples.union(
        examples.sparkSession.createDataFrame(fixed, _EXAMPLES_SCHEMA)
    )
    total_weight, cells = examples.agg(F.sum("weight"), F.sum(size("terms"))).first()
    as_vector = udf(
        lambda *parts: SparseVector(width, *parts), VectorUDT(), useArrow=False
    )
    # Every iteration is a job, so the tasks are kept few and full.
    vectors = examples.coalesce(1 + cells // 2_000_000).select(
        "label", "weight", as_vector("terms", "amounts").alias("features")
    )
    regression = LogisticRegression(
        weightCol="weight",
        family="binomial",
        fitIntercept=False,
        standardization=False,
        regParam=sparsity / total_weight,
        elasticNetParam=0.7,
        maxIter=60,
        tol=1e-4,
    )
    return regression.fit(vectors).coefficients.toArray()
