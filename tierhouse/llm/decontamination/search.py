"""Searching every document for the items of a benchmark."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tierhouse.llm.corpus import document_key, whole_text, with_findings
from tierhouse.llm.decontamination.alignment import Probe, holds_phrase
from tierhouse.llm.decontamination.anchors import Anchors, Clue
from tierhouse.llm.decontamination.latent import LatentSpace, project
from tierhouse.llm.decontamination.passages import (
    OTHER_WORD,
    PASSAGE_WORDS,
    Passages,
    Vocabulary,
)
from tierhouse.llm.workers import arrow_layout, batch_of, decoded, map_slices
from tierhouse.operators.joins import union_all
from tierhouse.sources.scratch import pinned

_LEAKS = (
    "key struct<doc_id: long, text_hash: long>, item_id long, "
    "overlap double, has_answer boolean, cosine double"
)
_ANSWER_CUE = re.compile(r"\b(?:answer|solution)\s*(?::|is\b)", re.IGNORECASE)
_CLOSING_WORDS = 5
# A shorter answer stands in too many places to lead to its item.
_TELLING_ANSWER_WORDS = 4
_WINDOWS_AT_A_TIME = 512


@dataclass(frozen=True)
class LeakSearch:
    """What counts as a leak, and how it is searched for.

    Attributes:
        rank: The dimensions of the latent space.
        min_cosine: A candidate is a window of a document this close to a passage of an item.
        min_coverage: It must also reach this share of the passage's length in that direction. A
            window with one rare word of an item points the right way, but not far. Neither limit
            can lose a leak: a window with enough of the item's words is a candidate anyway.
        min_overlap: A leak repeats this share of the item's words, in order. Of a long item, any
            three consecutive passages are enough.
        min_overlap_with_answer: The lower share that suffices if the item's answer stands there.
        min_common_words: Fewer common words are chance, unless they are the whole item.
        min_item_words: Shorter items would be found everywhere, and are not looked for.
        block_bytes: The benchmark is searched in blocks of about this much text, each with a latent
            space of its own. It bounds what is broadcast, and leaves no item out.
    """

    rank: int = 128
    min_cosine: float = 0.3
    min_coverage: float = 0.35
    min_overlap: float = 0.6
    min_overlap_with_answer: float = 0.4
    min_common_words: int = 8
    min_item_words: int = 5
    block_bytes: int = 1_000_000

    def words_needed(self, length: int, has_answer: bool) -> int:
        """Say how many of ``length`` words a leak repeats."""
        share = self.min_overlap_with_answer if has_answer else self.min_overlap
        return min(max(math.ceil(share * length), self.min_common_words, 1), length)


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearch = LeakSearch()
) -> DataFrame:
    """Give the ``key``, ``item_id``, ``overlap``, ``has_answer`` and ``cosine`` of each leak.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``. Without one, an item's answer is
    what follows "Answer:" in its text, or else its closing words. Case and punctuation are ignored.
    Documents are searched whole, where they lie; their text is not shuffled.

    Null and empty texts hold no leak and are no item. Null ids stay null. A document and an item
    give one row, that of their best match, however often either is repeated. Further columns are
    ignored, and if either table is empty so is the result.
    """
    answer = whole_text("answer") if "answer" in benchmark.columns else lit("")
    item = [
        col("item_id").cast("long"),
        whole_text().alias("text"),
        answer.alias("answer"),
    ]
    items = benchmark.select(*item).distinct()
    size = items.agg(F.sum(octet_length("text") + octet_length("answer"))).first()[0]
    blocks = math.ceil((size or 1) / search.block_bytes)
    block_no = pmod(xxhash64("item_id", "text"), lit(blocks))
    texts = documents.select(document_key(), "text")
    found = (
        _search(texts, items.filter(block_no == n).collect(), search)
        for n in range(blocks)
    )
    best = F.max(struct("overlap", "has_answer", "cosine")).alias("best")
    return (
        union_all(found)
        .groupBy("key", "item_id")
        .agg(best)
        .select("key", "item_id", "best.*")
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearch = LeakSearch()
) -> DataFrame:
    """Give each row's ``doc_id``, ``contaminated``, leaked ``item_ids`` and best ``overlap``."""
    leaked = sort_array(collect_list("item_id")).alias("item_ids")
    leaks = find_leaks(documents, benchmark, search)
    findings = leaks.groupBy("key").agg(leaked, F.max("overlap").alias("overlap"))
    return with_findings(documents, findings).select(
        "key.doc_id",
        col("overlap").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        coalesce("overlap", lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, search: LeakSearch = LeakSearch()
) -> DataFrame:
    """Keep the rows that hold no item, with all their columns and repeats."""
    findings = find_leaks(documents, benchmark, search).groupBy("key").count()
    return (
        with_findings(documents, findings).filter(col("count").isNull()).select("row.*")
    )


class _Target(NamedTuple):
    """A passage of an item, and the probe that confirms it: the passage with its neighbours."""

    item_id: int | None
    words: list[int]
    probe: Probe
    answer: list[int]

    @property
    def extent(self) -> tuple[int, int]:
        """How many words are read before and after the start of a window to confirm it."""
        margin = self.probe.reach - len(self.words)
        return margin, 2 * PASSAGE_WORDS + margin + len(self.answer)

    def clues(self, search: LeakSearch) -> list[Clue]:
        """Give clues of which every leak meets at least one."""
        probe, answer = self.probe, self.answer
        alone, answered = (
            search.words_needed(probe.length, has) for has in (False, True)
        )
        if answered >= alone or len(answer) < _TELLING_ANSWER_WORDS:
            return [Clue(probe.words, min(alone, answered), probe.reach)]
        return [
            Clue(probe.words, alone, probe.reach),
            Clue(answer, len(answer), len(answer)),
        ]


@dataclass(frozen=True)
class _Index:
    """A block of the benchmark in its latent space."""

    search: LeakSearch
    vocabulary: Vocabulary
    targets: list[_Target]
    word_vectors: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray
    anchors: Anchors
    target_of_clue: Sequence[int]

    def leaks_in(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Confirm the candidates among a batch's texts."""
        passages = self.vocabulary.passages(decoded(batch["text"]))
        words = passages.words.ravel()
        bounds = (passages.bounds * PASSAGE_WORDS).tolist()
        best: dict[tuple, tuple] = {}
        for text_no, row, target_no, cosine in self.candidates(passages):
            target = self.targets[target_no]
            before, after = target.extent
            start = max(row * PASSAGE_WORDS - before, bounds[text_no])
            end = min(row * PASSAGE_WORDS + after, bounds[text_no + 1])
            if match := self._confirmed(target, words[start:end].tolist()):
                pair = text_no, target.item_id
                best[pair] = max(best.get(pair, ()), (*match, cosine))
        return (
            (batch["key"][n].as_py(), item, *match) for (n, item), match in best.items()
        )

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Give the text, row, target and cosine wherever a window may hold a target.

        A window is a passage and the next, so a verbatim target lies wholly inside some window.
        It is given if it comes close to the target, and if it meets one of the target's clues.
        """
        windows = project(passages.words, self.word_vectors)
        text_nos = np.repeat(
            np.arange(len(passages.bounds) - 1), np.diff(passages.bounds)
        )
        windows[:-1] += windows[1:] * (text_nos[1:] == text_nos[:-1])[:, None]
        norms = np.sqrt(np.einsum("ij,ij->i", windows, windows))
        for first in range(0, len(windows), _WINDOWS_AT_A_TIME):
            along = windows[first : first + _WINDOWS_AT_A_TIME] @ self.directions.T
            cells = np.flatnonzero(along > self.search.min_coverage * self.lengths)
            rows = first + cells // len(self.targets)
            targets = cells % len(self.targets)
            cosines = along.ravel()[cells] / norms[rows]
            is_close = cosines >= self.search.min_cosine
            columns = (text_nos[rows], rows, targets, cosines)
            yield from zip(*(column[is_close].tolist() for column in columns))
        for row, target_no in self._anchored(passages, text_nos):
            cosine = windows[row] @ self.directions[target_no] / (norms[row] or 1)
            yield int(text_nos[row]), row, target_no, float(cosine)

    def _anchored(
        self, passages: Passages, text_nos: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Give the row and target of each window in whose extent a clue is met."""
        last_clue, next_row = None, 0
        for clue_no, place in self.anchors.found_in(passages.words.ravel()):
            target_no, text_no = (
                self.target_of_clue[clue_no],
                text_nos[place // PASSAGE_WORDS],
            )
            before, after = self.targets[target_no].extent
            start = max((place - after) // PASSAGE_WORDS + 1, passages.bounds[text_no])
            end = min(
                (place + before) // PASSAGE_WORDS + 1, passages.bounds[text_no + 1]
            )
            if clue_no == last_clue:
                start = max(start, next_row)
            yield from ((row, target_no) for row in range(start, end))
            last_clue, next_row = clue_no, end

    def _confirmed(
        self, target: _Target, words: list[int]
    ) -> tuple[float, bool] | None:
        search, probe = self.search, target.probe
        has_answer = holds_phrase(words, target.answer)
        common = probe.common_words(
            words, search.words_needed(probe.length, has_answer)
        )
        return (common / probe.length, has_answer) if common else None


def _search(texts: DataFrame, items: Sequence[Row], search: LeakSearch) -> DataFrame:
    """Search all texts for one block of items."""
    items = sorted(items, key=str)
    vocabulary = Vocabulary.of([f"{item.text} {item.answer}" for item in items])
    if not (targets := list(_targets(items, vocabulary, search.min_item_words))):
        return texts.sparkSession.createDataFrame([], _LEAKS)
    padding = [OTHER_WORD] * PASSAGE_WORDS
    passages = np.array(
        [(target.words + padding)[:PASSAGE_WORDS] for target in targets]
    )
    space = LatentSpace.fit(texts, vocabulary, passages, search.rank)
    word_vectors = space.word_vectors
    places = project(passages, word_vectors)
    lengths = np.maximum(np.linalg.norm(places, axis=1), np.finfo(np.float32).tiny)
    owners, clues = zip(
        *((n, clue) for n, t in enumerate(targets) for clue in t.clues(search))
    )
    directions = places / lengths[:, None]
    anchors = Anchors.of(clues, space.idf)
    index = _Index(
        search, vocabulary, targets, word_vectors, directions, lengths, anchors, owners
    )
    layout = arrow_layout(_LEAKS)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch_of(index.leaks_in(batch), layout) for batch in batches)

    return pinned(map_slices(texts, scan, _LEAKS))


def _targets(
    items: Sequence[Row], vocabulary: Vocabulary, min_words: int
) -> Iterator[_Target]:
    """Cut each item into passages of equal length."""
    stated = [
        item.answer or "".join(_ANSWER_CUE.split(item.text)[1:][-1:]) for item in items
    ]
    texts = vocabulary.words([item.text for item in items])
    answers = vocabulary.words(stated)
    for item, words, answer in zip(items, texts, answers):
        if len(words) < max(min_words, 1):
            continue
        parts = math.ceil(len(words) / PASSAGE_WORDS)
        cuts = [len(words) * part // parts for part in range(parts + 1)]
        for part in range(parts):
            probe = Probe(words[cuts[max(part - 1, 0)] : cuts[min(part + 2, parts)]])
            passage = words[cuts[part] : cuts[part + 1]]
            yield _Target(
                item.item_id, passage, probe, answer or words[-_CLOSING_WORDS:]
            )
