"""URL allow/block filtering with glob rules, matched simultaneously by a multiword Shift-And automaton.

Each pattern character maps to one bit of a state vector. For each URL byte, a single shift-and-mask step advances all
patterns, and numpy vectorizes that step across many URLs. Pages are classified within their existing partitions,
without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.errors import PlanError
from tablemend.llm.batches import flatten_bytes, map_texts, with_output

VERDICTS = ("block", "allow")

MAX_STATES = 2_000_000
WORD_BATCH_SIZE = 1 << 16

# Vectorization only pays off across several URLs, so this many of the longest finish individually using Python ints.
STRAGGLER_THRESHOLD = 8

# Separates host and path in a canonical URL. Neither can contain it.
_SEPARATOR = "#"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ANY_BYTE = np.arange(256) != ord(_SEPARATOR)
_CONTINUATION = np.arange(256) & 0xC0 == 0x80
_ONE, _TOP = np.uint64(1), np.uint64(63)


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``.

    In both fields, ``*`` matches any sequence of characters and ``?`` matches one. Wildcards never span host and path.
    """

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS or not self.host or _SEPARATOR in self.name:
            raise PlanError(
                f"{self} needs the verdict block or allow, a host, and no {_SEPARATOR}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def patterns(self) -> Iterator[bytes]:
        base_pattern = self.host.encode().lower() + f"{_SEPARATOR}{self.path}*".encode()
        yield base_pattern
        yield b"*." + base_pattern


def _as_integer(words: np.ndarray) -> int:
    return int.from_bytes(words.astype("<u8").tobytes(), "little")


class GlobAutomaton:
    """Matches whole texts against many glob patterns at once."""

    def __init__(self, patterns: Sequence[bytes], max_states: int = MAX_STATES):
        num_states = sum(1 + len(pattern) - pattern.count(b"*") for pattern in patterns)
        if num_states > max_states:
            raise PlanError(
                f"the rules need {num_states} states, more than max_states={max_states}"
            )
        num_words = num_states // 64 + 1
        self._enter, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._initial, self._final = np.zeros((2, num_words), np.uint64)
        final_states, state = [], -1
        for pattern in patterns:
            state += 1
            self._set(self._initial, state)
            for byte in pattern:
                if byte == ord("*"):
                    self._set(self._stay, state, _ANY_BYTE)
                    continue
                state += 1
                if byte == ord("?"):
                    self._set(self._enter, state, _ANY_BYTE & ~_CONTINUATION)
                    self._set(self._stay, state, _CONTINUATION)
                else:
                    self._set(self._enter, state, byte)
            self._set(self._final, state)
            final_states.append(state)
        self._final_states = np.array(final_states, np.int64)

    @staticmethod
    def _set(masks: np.ndarray, state: int, on_bytes=...) -> None:
        masks[on_bytes, state // 64] |= np.uint64(1 << state % 64)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        data, offsets = flatten_bytes(texts)
        sizes = np.diff(offsets)
        longest_first = np.argsort(-sizes)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, WORD_BATCH_SIZE // len(self._initial))
        for batch_start in range(0, len(texts), batch_size):
            indices = longest_first[batch_start : batch_start + batch_size]
            matches[indices] = self._first_accepted(
                self._run(data, offsets[indices], sizes[indices])
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, descending_sizes: np.ndarray
    ) -> np.ndarray:
        states = np.tile(self._initial, (len(starts), 1))
        vectorized_steps = (
            descending_sizes[min(STRAGGLER_THRESHOLD, len(starts) // 2)]
            if len(starts) > STRAGGLER_THRESHOLD
            else 0
        )
        for position, count in enumerate(
            np.searchsorted(-descending_sizes, -np.arange(vectorized_steps))
        ):
            active = states[:count]
            input_bytes = data[starts[:count] + position]
            shifted = active << _ONE
            shifted[:, 1:] |= active[:, :-1] >> _TOP
            active[:] = (
                shifted & self._enter[input_bytes] | active & self._stay[input_bytes]
            )
        for row in np.flatnonzero(descending_sizes > vectorized_steps):
            states[row] = self._finish(
                states[row],
                data[
                    starts[row] + vectorized_steps : starts[row] + descending_sizes[row]
                ],
            )
        return states

    def _finish(self, state: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        @cache
        def get_masks(byte: int) -> tuple[int, int]:
            return _as_integer(self._enter[byte]), _as_integer(self._stay[byte])

        active = _as_integer(state)
        for transition_mask, self_loop_mask in map(
            get_masks, remaining_bytes.tobytes()
        ):
            active = active << 1 & transition_mask | active & self_loop_mask
        return np.frombuffer(active.to_bytes(state.nbytes, "little"), "<u8")

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._final
        word_index = (accepted != 0).argmax(axis=1)
        word = accepted[np.arange(len(states)), word_index]
        state = 64 * word_index + np.bitwise_count(~word & word - _ONE)
        return np.where(word != 0, np.searchsorted(self._final_states, state), -1)


class _UrlClassifier:
    def __init__(self, rules: Sequence[UrlRule], max_states: int):
        ranked_rules = sorted(
            set(rules),
            key=lambda rule: (-len(rule.name), VERDICTS.index(rule.verdict), rule.name),
        )
        rule_patterns = [
            (rule, pattern) for rule in ranked_rules for pattern in rule.patterns()
        ]
        self._automaton = GlobAutomaton(
            [pattern for _, pattern in rule_patterns], max_states
        )
        outcome_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        self._outcomes = pa.array(
            [(None, None), *((rule.name, rule.verdict) for rule, _ in rule_patterns)],
            outcome_type,
        )

    def __call__(self, urls: pa.Array) -> pa.Array:
        return self._outcomes.take(self._automaton.first_match(urls) + 1)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = "allow",
    url: str = "url",
    output: str = "judgement",
    max_states: int = MAX_STATES,
) -> DataFrame:
    """Add a struct column with each URL's ``host``, ``path``, longest matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path continues to
    ``?`` or ``#``. No other normalization is applied: a port remains part of the host and can be matched with ``:*``.
    Host and path are empty if the URL is null or has no ``://``. Ties between rules of equal length are broken by
    verdict (block first), then by name. If no rule matches, the rule is null and the verdict is ``default``. URLs are
    never truncated. Duplicate rows get identical results, and empty input produces empty output. An existing column
    with the same name as ``output`` is preserved as ``input_<output>``.

    Each rule needs about two states per character, and each state takes 64 bytes of masks per worker. Rule sets that
    exceed ``max_states`` raise ``PlanError``; the default allows 128 MB, or roughly 40,000 hosts.
    """
    if default not in VERDICTS:
        raise PlanError("the default verdict is block or allow")
    url_col = F.coalesce(url, F.lit(""))
    host = F.translate(
        F.regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = F.regexp_extract(url_col, _HOST_AND_PATH_PATTERN, 2)
    canonical_url = F.concat(host, F.lit(_SEPARATOR), path)
    classifier = _UrlClassifier(rules, max_states)
    outcome = map_texts(
        pages.sparkSession,
        canonical_url,
        classifier,
        "struct<rule: string, verdict: string>",
    )
    verdict = F.coalesce(outcome["verdict"], F.lit(default))
    fields = {"host": host, "path": path, "rule": outcome["rule"], "verdict": verdict}
    return with_output(
        pages, output, F.struct(*(value.alias(name) for name, value in fields.items()))
    )
