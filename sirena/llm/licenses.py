"""License notice detection using a single word-level suffix automaton built from all templates.

Each text is scanned once to find the longest template match (a "run") ending at every word. Long runs that appear
in the same order in the text and a template are chained, allowing small gaps such as a filled-in name. A chain that
covers enough of its template is reported as a span of that license. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_union,
    arrow_udf,
    greatest,
    lit,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sirena.llm.arrays import iter_text_batches
from sirena.llm.documents import share
from sirena.llm.license_templates import LICENSE_NOTICES, LICENSE_PHRASES
from sirena.llm.suffix_automaton import SuffixAutomaton

MAX_TEMPLATE_WORDS = 500_000

_PHRASE_SCORE = 0.25
# Translation table that lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words long, phrases array<struct<label: string, start_word: long>>, "
    "spans array<struct<label: string, start_word: long, end_word: long, coverage: double>>"
)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


@dataclass(frozen=True)
class ChainingConfig:
    """Thresholds for chaining matched runs into license spans.

    Runs of at least ``min_run`` words are chained across gaps of up to ``max_gap`` words in both the text and the
    template. A chain must cover at least ``min_coverage`` of its template and at least ``min_words`` words. Templates
    shorter than ``min_words`` must match in full, since two license versions may differ by a single word.
    """

    min_run: int = 4
    max_gap: int = 12
    min_coverage: float = 0.5
    min_words: int = 16


class _Chain(NamedTuple):
    covered: int
    start: int
    end: int
    template_end: int


class LicenseScanner:
    """Scans texts for exact ``phrases`` and approximate ``notices``, both given as (label, template text) pairs."""

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES,
        notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
        chaining: ChainingConfig = ChainingConfig(),
    ):
        templates = [
            _split_words(template_text.encode())
            for _, template_text in (*phrases, *notices)
        ]
        self.labels = [label for label, _ in (*phrases, *notices)]
        self.sizes = list(map(len, templates))
        self.first_notice = len(phrases)
        self.chaining = chaining
        if sum(self.sizes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Every task gets the templates, so they may have {MAX_TEMPLATE_WORDS} words at most"
            )
        if not all(self.sizes) or any(
            size < chaining.min_run for size in self.sizes[len(phrases) :]
        ):
            raise ValueError(f"A phrase needs a word, and a notice {chaining.min_run}")
        self.automaton = SuffixAutomaton(templates)
        self.shortest_useful = min([chaining.min_run, *self.sizes])
        self.phrases_ending = self._phrases_ending()

    def _phrases_ending(self) -> list[list[int]]:
        """Return, for each automaton state, the ids of the phrases that are suffixes of its longest run."""
        automaton = self.automaton
        phrase_ids: list[list[int]] = [[] for _ in automaton.moves]
        for state in sorted(
            range(1, len(phrase_ids)), key=automaton.longest.__getitem__
        ):
            suffix_link = automaton.link[state]
            lengths = range(
                automaton.longest[suffix_link] + 1, automaton.longest[state] + 1
            )
            full_matches = [
                idx
                for idx, end in automaton.ends[state]
                if end == self.sizes[idx] and end in lengths
            ]
            phrase_ids[state] = phrase_ids[suffix_link] + [
                idx for idx in full_matches if idx < self.first_notice
            ]
        return phrase_ids

    def _chains(
        self, runs: Sequence[tuple[int, int, int]]
    ) -> Iterator[tuple[int, _Chain]]:
        """Yield the template id and the best chain ending at each occurrence of each run in a notice template."""
        max_gap = self.chaining.max_gap
        open_chains: dict[int, list[_Chain]] = defaultdict(list)
        for start, end, state in runs:
            for template_id, template_end in self.automaton.ends[state]:
                if template_id < self.first_notice:
                    continue
                open_chains[template_id] = [
                    chain
                    for chain in open_chains[template_id]
                    if chain.end + max_gap >= start
                ]
                best_chain = _Chain(end - start, start, end, template_end)
                for chain in open_chains[template_id]:
                    added_words = min(
                        end - start, end - chain.end, template_end - chain.template_end
                    )
                    if (
                        added_words > 0
                        and template_end - (end - start) - chain.template_end <= max_gap
                    ):
                        best_chain = max(
                            best_chain,
                            _Chain(
                                chain.covered + added_words,
                                chain.start,
                                end,
                                template_end,
                            ),
                        )
                open_chains[template_id].append(best_chain)
                yield template_id, best_chain

    def _spans(
        self, runs: Sequence[tuple[int, int, int]], n_words: int
    ) -> list[tuple[str, int, int, float]]:
        """Return spans that meet the coverage thresholds, resolving overlaps by matched words times coverage."""
        candidates = []
        for template_id, chain in self._chains(runs):
            size = self.sizes[template_id]
            if chain.covered >= max(
                self.chaining.min_coverage * size, min(size, self.chaining.min_words)
            ):
                candidates.append(
                    (
                        -chain.covered**2 / size,
                        chain.start,
                        chain.end,
                        template_id,
                        chain.covered / size,
                    )
                )
        occupied, spans = bytearray(n_words), []
        for _, start, end, template_id, coverage in sorted(candidates):
            if not any(occupied[start:end]):
                occupied[start:end] = b"\1" * (end - start)
                spans.append((self.labels[template_id], start, end, coverage))
        return sorted(spans, key=lambda span: span[1])

    def __call__(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Scan a UTF-8 text and return its word count, phrase matches and license spans."""
        words, phrases, runs = _split_words(text), [], []
        for position, state, length in self.automaton.matching_statistics(words):
            if length < self.shortest_useful:
                continue
            end = position + 1
            for phrase_id in self.phrases_ending[state]:
                if self.sizes[phrase_id] <= length:
                    phrases.append(
                        (self.labels[phrase_id], end - self.sizes[phrase_id])
                    )
            if length >= self.chaining.min_run:
                if runs and runs[-1][0] == end - length:
                    runs.pop()
                runs.append((end - length, end, state))
        return len(words), phrases, self._spans(runs, len(words)) if runs else []


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Detect license phrases and notices in each document.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``phrases``, ``spans``, ``labels`` and ``score``.

    Words are sequences of ASCII letters, digits and non-ASCII characters, indexed from 0; A-Z are lowercased.
    Each span has a ``label``, a ``start_word``, an exclusive ``end_word`` and the ``coverage`` of its template.
    ``labels`` is the sorted union of phrase and span labels. ``score`` is the highest coverage; a phrase match
    alone scores 0.25.

    Texts are never truncated. A null or empty text has no words, no labels and a score of 0. Ties between spans at
    the same position go to the template listed first. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    broadcast_scanner = share(documents.sparkSession, scanner or LicenseScanner())
    schema = StructType.fromDDL(_SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            yield pa.array(
                list(
                    map(
                        broadcast_scanner.value,
                        texts.cast(pa.large_binary()).to_pylist(),
                    )
                ),
                arrow_type,
            )

    matches = documents.select("doc_id", scan("text").alias("found")).select(
        "doc_id", "found.*"
    )
    score = greatest(
        array_max("spans.coverage"),
        when(F.size("phrases") > 0, _PHRASE_SCORE),
        lit(0.0),
    )
    return matches.withColumns(
        {
            "labels": sort_array(array_union("phrases.label", "spans.label")),
            "score": score,
        }
    )
