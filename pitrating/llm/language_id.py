"""Tell the language of texts, word by word, with a linear-chain conditional random field.

A word is a run of letters. Its features are its letter n-grams, those at its edges
being its affixes, and its place in a lexicon of words that several learnt documents
share. Learned transitions tie neighbouring words together, so that a short or unknown
word follows the words around it, and forward-backward gives each word a probability for
every language. The language of a text is the one with the largest share of its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitrating.llm.shared import text_or_empty

UNKNOWN = "und"
# Documents of each language that are learnt from, and the words taken from each. More change little.
SAMPLE_PER_LANGUAGE = 600
SAMPLE_WORDS = 60
# Letter n-grams have up to this many letters and share this many weights.
LONGEST_GRAM = 4
GRAMS = 1 << 16
# A word belongs to the lexicon when so many learnt documents hold it.
LEXICON_DOCUMENTS = 3
ROUNDS = 80
PENALTY = 1e-4
# Characters of text that are labelled at a time.
BLOCK = 1 << 21

WORD = re.compile(r"[^\W\d_]+")


def letters_only(text: str) -> list[str]:
    """The words of a text in lower case."""
    return WORD.findall(text.lower())


def has_letter(word: str) -> bool:
    """False for the few numeric signs, such as fractions, that count as word characters."""
    return word.isalpha() or any(map(str.isalpha, word))


def gram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all words with their edges marked: features in the order of words, and where each word's begin."""
    codes = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.repeat(np.cumsum(lengths), lengths)
    places = np.arange(len(codes))
    grams = np.zeros((len(codes), LONGEST_GRAM), np.int64)
    hashed = np.zeros(len(codes), np.uint32)
    for n in range(LONGEST_GRAM):
        hashed[: len(codes) - n] = (hashed[: len(codes) - n] ^ codes[n:]) * np.uint32(0x9E3779B1) + np.uint32(n)
        mixed = hashed ^ (hashed >> np.uint32(15))
        grams[:, n] = np.where(places + n < ends, mixed % np.uint32(GRAMS), GRAMS)
    return grams.ravel(), (np.cumsum(lengths) - lengths) * LONGEST_GRAM


def forward(emissions: np.ndarray, transitions: np.ndarray, start: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward vectors of many chains laid end to end, each scaled to the sum 1.

    ``first`` marks where chains begin: there the vector before counts for nothing.
    The words are cut into blocks that advance side by side. One pass finds what each
    block does to any vector that enters it, a short one carries the vectors from
    block to block, and a last one fills the blocks.
    """
    count, labels = emissions.shape
    steps = max(1, int(count**0.5) // 2)
    blocks = -(-count // steps)
    padded = np.ones((blocks * steps, labels))
    padded[:count] = emissions
    padded = padded.reshape(blocks, steps, labels)
    begins = np.zeros(blocks * steps, bool)
    begins[:count] = first
    begins = begins.reshape(blocks, steps)

    def advance(state: np.ndarray, step: int) -> np.ndarray:
        after = state @ transitions
        chains = np.flatnonzero(begins[:, step])
        after[chains] = state[chains].sum(axis=-1, keepdims=True) * start
        return after * (padded[:, step] if state.ndim == 2 else padded[:, step, None])

    effect = np.broadcast_to(np.eye(labels), (blocks, labels, labels))
    for step in range(steps):
        effect = advance(effect, step)
        effect = effect / effect.sum(axis=(1, 2), keepdims=True)
    entering = np.empty((blocks, labels))
    state = start / start.sum()
    for block in range(blocks):
        entering[block] = state
        state = state @ effect[block]
        state = state / state.sum()
    result = np.empty_like(padded)
    for step in range(steps):
        entering = advance(entering, step)
        entering = entering / entering.sum(axis=1, keepdims=True)
        result[:, step] = entering
    return result.reshape(-1, labels)[:count]


def backward(emissions: np.ndarray, transitions: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each word, how well what follows in its chain fits each label, scaled to the sum 1.

    It is the forward pass over the reversed words, without a word's own emission.
    """
    labels = emissions.shape[1]
    reverse = forward(emissions[::-1], transitions.T, np.ones(labels), last[::-1])[::-1]
    after = np.ones_like(emissions)
    after[:-1] = reverse[1:] @ transitions.T
    after[last] = 1
    return after / after.sum(axis=1, keepdims=True)


@dataclass
class LanguageChain:
    """Weights of a conditional random field over the words of a text."""

    languages: list[str]
    lexicon: dict[str, int]
    weights: np.ndarray  # one row per n-gram, an empty one, and one per word of the lexicon
    transitions: np.ndarray
    start: np.ndarray

    def lexicon_features(self, words: list[str]) -> np.ndarray:
        return np.fromiter((GRAMS + 1 + self.lexicon[w] if w in self.lexicon else GRAMS for w in words), np.int64, len(words))

    def emissions(self, words: list[str]) -> np.ndarray:
        """How well each word fits each language, the best being 1."""
        scores = np.empty((len(words), len(self.languages)))
        for i in range(0, len(words), 20_000):
            some = words[i : i + 20_000]
            grams, begins = gram_features(some)
            scores[i : i + 20_000] = np.add.reduceat(self.weights[grams], begins) + self.weights[self.lexicon_features(some)]
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))

    def probabilities(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of each language for each word of chains of the given lengths, laid end to end."""
        ends = np.cumsum(lengths)
        first, last = np.zeros((2, len(emissions)), bool)
        first[ends - lengths], last[ends - 1] = True, True
        moves = np.exp(self.transitions)
        both = forward(emissions, moves, np.exp(self.start), first) * backward(emissions, moves, last)
        return both / both.sum(axis=1, keepdims=True)

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Probabilities of the words of each text, one row per word. Words without a letter get zeros."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        flat = np.empty(lengths.sum(), object)
        flat[:] = [word for words in texts for word in words]
        codes, distinct = pd.factorize(flat)
        real = np.fromiter(map(has_letter, distinct), bool, len(distinct))[codes]
        labelled = np.zeros((len(flat), len(self.languages)))
        ends = np.cumsum(lengths)
        if real.any() and self.languages:
            counts = np.diff(np.concatenate([[0], np.cumsum(real)])[np.concatenate([[0], ends])])
            labelled[real] = self.probabilities(self.emissions(list(distinct))[codes[real]], counts[counts > 0])
        return np.split(labelled, ends[:-1])


def learn_chain(samples: list[tuple[str, list[str]]]) -> LanguageChain:
    """Fit the field to ``(language, words)`` samples by gradient ascent on its likelihood.

    The samples are monolingual, so they are joined in random order into chains of
    three: that shows the field both how words stay in a language and how they leave it.
    """
    languages = sorted({language for language, _ in samples})
    holders = Counter(word for _, words in samples for word in set(words))
    lexicon = {word: n for n, word in enumerate(sorted(w for w, count in holders.items() if count >= LEXICON_DOCUMENTS))}
    size = len(languages)
    model = LanguageChain(languages, lexicon, np.zeros((GRAMS + 1 + len(lexicon), size)), np.zeros((size, size)), np.zeros(size))
    if size < 2:
        return model
    order = np.random.default_rng(0).permutation(len(samples))
    samples = [samples[n] for n in order]
    lengths = np.array([len(words) for _, words in samples])
    truth = np.repeat([languages.index(language) for language, _ in samples], lengths)
    chains = np.add.reduceat(lengths, np.arange(0, len(lengths), 3))
    starts = np.cumsum(chains) - chains
    inner = np.setdiff1d(np.arange(1, len(truth)), starts)
    flat = np.empty(len(truth), object)
    flat[:] = [word for _, words in samples for word in words]
    codes, distinct = pd.factorize(flat)
    grams, begins = gram_features(list(distinct))
    known = model.lexicon_features(list(distinct))
    owner = np.repeat(np.arange(len(distinct)), np.diff(np.append(begins, len(grams))))
    features, owner = np.concatenate([grams, known]), np.concatenate([owner, np.arange(len(distinct))])
    features, owner = features[features != GRAMS], owner[features != GRAMS]
    observed = np.eye(size)[truth]
    ends = starts + chains - 1
    first, last = np.zeros((2, len(truth)), bool)
    first[starts], last[ends] = True, True

    parts = [model.weights, model.transitions, model.start]
    slopes, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, ROUNDS + 1):
        emissions, moves = model.emissions(list(distinct))[codes], np.exp(model.transitions)
        ahead = forward(emissions, moves, np.exp(model.start), first)
        behind = backward(emissions, moves, last)
        expected = ahead * behind
        expected /= expected.sum(axis=1, keepdims=True)
        missing = observed - expected
        pairs = ahead[inner - 1][:, :, None] * moves * (emissions * behind)[inner][:, None, :]
        pairs /= pairs.sum(axis=(1, 2), keepdims=True)
        turns = np.bincount(truth[inner - 1] * size + truth[inner], minlength=size * size).reshape(size, size)
        by_word = np.stack([np.bincount(codes, missing[:, n], len(distinct)) for n in range(size)], axis=1)
        by_feature = [np.bincount(features, by_word[owner, n], len(model.weights)) for n in range(size)]
        gradients = [np.stack(by_feature, axis=1), turns - pairs.sum(axis=0), missing[starts].sum(axis=0)]
        for part, gradient, slope, square in zip(parts, gradients, slopes, squares, strict=True):
            gradient = gradient / len(truth) - PENALTY * part
            slope += 0.1 * (gradient - slope)
            square += 0.01 * (gradient**2 - square)
            part += 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, words: int = SAMPLE_WORDS) -> LanguageChain:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` documents of each language.

    They are taken in the order of a hash of doc_id, and of each up to ``words``
    successive words from anywhere in its text. Rows without a doc_id, a language or
    a word don't count. Languages are expected to be few: the model grows with them.
    """
    known = docs.filter("doc_id is not null and lang is not null").select("doc_id", "lang").distinct()
    known = known.withColumn("hash", F.xxhash64("doc_id"))
    # One row per language. Of a large one only the small hashes are ranked: four times as many as are wanted.
    sizes = known.groupBy("lang").agg(F.count("*").alias("documents"))
    share = F.lit(4.0 * per_language) / F.col("documents")
    near = known.join(F.broadcast(sizes), "lang").filter(F.col("hash") / float(1 << 63) <= 2 * share - 1)
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    # At most per_language rows for each language, so the broadcast is bounded; so are the words that come back.
    chosen = near.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_language).select("doc_id", "lang")
    sample = docs.select("doc_id", "lang", text_or_empty().alias("text")).join(F.broadcast(chosen), ["doc_id", "lang"])

    def stretch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, language, text in zip(batch["doc_id"], batch["lang"], batch["text"], strict=True):
                found = [w for w in letters_only(text) if has_letter(w)]
                begin = np.random.default_rng(abs(doc_id)).integers(0, max(1, len(found) - words + 1))
                rows.append((doc_id, language, " ".join(found[begin : begin + words])))
            yield pd.DataFrame(rows, columns=["doc_id", "lang", "words"])

    rows = sample.mapInPandas(stretch, "doc_id bigint, lang string, words string").filter("words != ''")
    rows = rows.groupBy("lang", "doc_id").agg(F.min("words").alias("words")).toPandas().sort_values(["lang", "doc_id"])
    return learn_chain([(language, text.split(" ")) for language, text in zip(rows["lang"], rows["words"], strict=True)])


def blocks(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in lists of about ``BLOCK`` characters."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= BLOCK:
            yield some
            some, size = [], 0
    if some:
        yield some


def detect_languages(docs: DataFrame, model: LanguageChain, keep: list[str | Column]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``lang_pred`` and ``score``, its share of the words of ``text`` (0 to 1).

    Whole texts are labelled. A text that is null or has no letter is ``und`` with a
    score of 0, and so is every text when nothing was learnt. Of languages with
    equal shares the first in the alphabet counts.
    """

    @F.pandas_udf("lang_pred string, score double")
    def vote(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts in blocks(batch):
                for found in model.label([letters_only(text) for text in texts]):
                    shares = found.sum(axis=0)
                    total = shares.sum()
                    best = int(shares.argmax()) if total else -1
                    rows.append((model.languages[best], min(1.0, shares[best] / total)) if total else (UNKNOWN, 0.0))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return docs.select(*keep, vote(text_or_empty()).alias("__found")).select("*", "__found.*").drop("__found")


def language_spans(docs: DataFrame, model: LanguageChain) -> DataFrame:
    """Where the language changes within texts: per span its doc_id, ``start`` and ``end`` (characters), ``lang`` and ``words``.

    A span runs from its first word to the end of its last one. Texts without a
    letter have none. Repeated documents are labelled as often as they stand there.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                places = [m.span() for m in WORD.finditer(text)]
                found = model.label([[text[a:b].lower() for a, b in places]])[0] if places else np.zeros((0, 0))
                run = None
                for (begin, end), row in zip(places, found, strict=True):
                    if not row.any():
                        continue
                    language = model.languages[int(row.argmax())]
                    if run and run[3] == language:
                        run[2], run[4] = end, run[4] + 1
                    else:
                        run = [doc_id, begin, end, language, 1]
                        rows.append(run)
            found = pd.DataFrame(rows, columns=["doc_id", "start", "end", "lang", "words"])
            yield found.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInPandas(label, "doc_id bigint, start bigint, end bigint, lang string, words bigint")
