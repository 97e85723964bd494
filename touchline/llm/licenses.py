"""Licence detection using prioritised signature rules.

A keyword prefilter runs each rule only on texts that contain one of its keywords, so most texts skip regex matching.
When detections overlap, the higher priority wins; at equal priority, a detection contained in another is dropped.
The scan is a single pass with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import normalise_text
from touchline.llm.tasks import Columns, map_partitions, iter_text_chunks
from touchline.llm.words import ALPHANUMERIC, split_words

MAX_PRIORITY = 100

_DETECTIONS_TYPE = (
    "array<struct<label: string, start: int, end: int, priority: int, base: boolean>>"
)
_SEPARATORS_TO_SPACES = bytes(
    value if ALPHANUMERIC[value] else 0x20 for value in range(256)
)


class Rule(NamedTuple):
    """A licence signature matched on lowercase words joined by single spaces. ``base`` rules are never suppressed."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    base: bool = False


class Detection(NamedTuple):
    """A rule match spanning the word offsets ``start`` (inclusive) to ``end`` (exclusive)."""

    label: str
    start: int
    end: int
    priority: int
    base: bool


# Every mention of these three licence families is reported.
BASE_RULES = (
    Rule("mit", ("mit",), "mit license", 40, base=True),
    Rule("apache", ("apache",), "apache license", 40, base=True),
    Rule("gpl", ("general",), "general public license", 40, base=True),
)


def parse_rules(rules_text: str) -> list[Rule]:
    """Parse rules in the format documented in ``license_rules.txt``."""
    rules, priority = [], MAX_PRIORITY
    for line in rules_text.splitlines():
        if section := re.match(r"\[(\d+)]", line):
            priority = int(section[1])
        elif line.strip() and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = pattern.replace("{licence}", "licen[sc]e").replace(
                " ~ ", " (?:[^ ]+ ){0,12}?"
            )
            pattern = re.sub(r"\{v(\d)}", r"(?:version |ver |v ?)?\1", pattern)
            rules.append(Rule(label, tuple(keywords.split(",")), pattern, priority))
    return rules


def standard_rules() -> list[Rule]:
    """Return the base rules followed by the rules bundled with the library."""
    rules_text = (
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
    )
    return [*BASE_RULES, *parse_rules(rules_text)]


def match_rules(text: bytes, rules: Sequence[Rule]) -> Iterator[Detection]:
    """Yield every match in a lowercase text, in rule order."""
    words = b" %s " % b" ".join(text.translate(_SEPARATORS_TO_SPACES).split())
    space_offsets = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
    for rule in rules:
        for match in re.finditer(f" (?:{rule.pattern})(?= )".encode(), words):
            yield Detection(
                rule.label,
                *space_offsets.searchsorted(match.span()).tolist(),
                rule.priority,
                rule.base,
            )


def resolve_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Drop detections that are contained in an accepted detection or overlap one of higher priority.

    Ties keep the first detection. Base detections are always kept and never suppress others.
    """
    accepted = [detection for detection in detections if detection.base]
    priorities, max_ends = np.zeros(
        (2, max((detection.end for detection in detections), default=0)), np.int32
    )
    for detection in sorted(detections, key=lambda d: (-d.priority, d.start - d.end)):
        span = slice(detection.start, detection.end)
        if (
            not detection.base
            and max_ends[span.start] < span.stop
            and priorities[span].max() <= detection.priority
        ):
            priorities[span], max_ends[span] = detection.priority, np.maximum(
                max_ends[span], span.stop
            )
            accepted.append(detection)
    return sorted(accepted, key=lambda d: (d.start, d.end))


def _scan_batches(
    batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[Columns]:
    inverted_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for keyword in rule.keywords:
            inverted_index[keyword].append(rule_id)
    keyword_hashes = pa.array(
        split_words(pa.array([" ".join(inverted_index)])).hashes()
    )
    postings = list(inverted_index.values())
    for docs in iter_text_chunks(batches):
        words = split_words(pc.ascii_lower(docs["text"]), ALPHANUMERIC)
        keyword = pc.index_in(words.hashes(), keyword_hashes).fill_null(-1).to_numpy()
        hits = np.flatnonzero(keyword >= 0)
        rows = words.offsets.searchsorted(hits, side="right") - 1
        rule_ids_by_row = defaultdict(set)
        for row, keyword_idx in set(zip(rows.tolist(), keyword[hits].tolist())):
            rule_ids_by_row[row].update(postings[keyword_idx])
        detections = [[]] * len(docs)
        for row, rule_ids in rule_ids_by_row.items():
            text = words.data[words.bounds[row] : words.bounds[row + 1]]
            detections[row] = resolve_overlaps(
                list(match_rules(text, [rules[i] for i in sorted(rule_ids)]))
            )
        yield [docs["doc_id"], words.counts, detections]


def find_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Detect licences in each row, returning ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Detections are reported
    after overlap resolution, and their labels are deduplicated and sorted. The score is the highest priority found,
    scaled from 0 (no detections) to 1 (a machine-readable tag).

    A null or empty text has no words and no detections. If rules tie on span and priority, the earlier rule wins.
    Rows are scanned independently and without truncation, including those with a null or duplicate id. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), normalise_text().alias("text"))
    scan = partial(_scan_batches, rules=standard_rules() if rules is None else rules)
    scanned_df = map_partitions(
        texts, scan, f"doc_id bigint, n_words bigint, detections {_DETECTIONS_TYPE}"
    )
    score = F.coalesce(F.array_max("detections.priority") / MAX_PRIORITY, F.lit(0.0))
    return scanned_df.withColumns(
        {"labels": F.array_sort(F.array_distinct("detections.label")), "score": score}
    )
