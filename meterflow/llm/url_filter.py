"""URL filtering with one bit-parallel automaton for all glob rules (Shift-And; Baeza-Yates and Gonnet 1992).

URLs are canonicalized to host and path. Each position in each rule is one bit of a state vector that spans as
many 64-bit words as needed, and each byte of a URL advances all rules at once. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
)

from meterflow.llm.arrays import lengths_to_offsets

ALLOW, BLOCK = "allow", "block"
# Limits the size of the transition masks sent to every task (64 bytes per state).
MAX_STATES = 1_000_000

# Delimiter between host and path, neither of which can contain it.
_SEPARATOR = "#"
_STATE_WORDS_PER_BATCH = 1 << 17
_BYTES = np.arange(256)
_IS_NON_SEPARATOR = _BYTES != ord(_SEPARATOR)
_IS_CONTINUATION_BYTE = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs that match a host glob and a path glob. ``*`` matches any text and ``?`` any single character.

    The host is matched with a leading dot, so ``*.example.org`` covers that host and all its subdomains. The
    optional ``name`` is reported for URLs where this rule is the first match.
    """

    verdict: str
    host: str
    path: str = "*"
    name: str | None = None

    @property
    def glob(self) -> str:
        return f"{self.host.encode().lower().decode()}{_SEPARATOR}{self.path}"


def build_site_rules(sites: Sequence[tuple[str, str, str]]) -> list[Rule]:
    """Build rules from (verdict, host, path prefix) that also cover subdomains. Longest rule first; block wins ties."""
    sorted_sites = sorted(
        sites, key=lambda site: (-len(site[1] + site[2]), site[0] != BLOCK)
    )
    return [
        Rule(verdict, f"*.{host}", f"{path}*", host + path)
        for verdict, host, path in sorted_sites
    ]


def apply_url_rules(
    pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, and the ``rule`` name, ``verdict`` and ``glob`` of its first match.

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased. The path extends
    from there to ``?``, ``#`` or the end. Both are empty if ``url`` is null or has no ``://``. If no rule matches,
    the verdict is ``default``. Long URLs are not truncated, ids may be null or duplicated, other columns are
    ignored, and empty input returns no rows.
    """
    outcomes = pa.array(
        [
            *((rule.name, rule.verdict, rule.glob) for rule in rules),
            (None, default, None),
        ],
        pa.struct({"rule": pa.string(), "verdict": pa.string(), "glob": pa.string()}),
    )
    automaton = GlobAutomaton([rule.glob for rule in rules])

    @arrow_udf("rule string, verdict string, glob string")
    def match_rules(urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_match(urls))

    host, path = _parse_host_and_path(col("url").cast("string"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    canonical_url = concat(lit("."), "host", lit(_SEPARATOR), "path")
    return parsed.withColumn("outcome", match_rules(canonical_url)).select(
        "page_id", "host", "path", "outcome.*"
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return (
        translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        path,
    )


class GlobAutomaton:
    """Matches whole strings against all globs at once. Wildcards never match the separator.

    Each glob has a start state and one state per literal byte or ``?``. An input byte shifts the active bits left by
    one, into the states that accept it, and keeps them set in states with a self-loop on it, such as those before a
    ``*``. Start states cannot be entered from another state, so bits never carry from one glob into the next.
    """

    def __init__(self, globs: Sequence[str]):
        if sum(len(glob.encode()) + 1 for glob in globs) > MAX_STATES:
            raise ValueError(f"The rules need more than {MAX_STATES} states")
        no_match = np.zeros(256, bool)
        entry_masks = []
        loop_masks = []
        start_states = []
        final_states = []
        for glob in globs:
            start_states.append(len(entry_masks))
            entry_masks.append(no_match)
            loop_masks.append(no_match)
            for byte in glob.encode():
                if byte == ord("*"):
                    loop_masks[-1] = _IS_NON_SEPARATOR
                elif byte == ord("?"):
                    entry_masks.append(_IS_NON_SEPARATOR & ~_IS_CONTINUATION_BYTE)
                    loop_masks.append(_IS_CONTINUATION_BYTE)
                else:
                    entry_masks.append(_BYTES == byte)
                    loop_masks.append(no_match)
            final_states.append(len(entry_masks) - 1)
        # Append an always-active fallback state for strings that match no glob.
        start_states.append(len(entry_masks))
        final_states.append(len(entry_masks))
        self._enters = _pack_bits(np.stack([*entry_masks, no_match], 1))
        self._loops = _pack_bits(np.stack([*loop_masks, ~no_match], 1))
        states = np.arange(len(entry_masks) + 1)
        self._starts = _pack_bits(np.isin(states, start_states))
        self._finals = _pack_bits(np.isin(states, final_states))
        self._final_states = np.array(final_states)

    def first_match(self, strings: pa.Array) -> np.ndarray:
        """Return the index of the first matching glob for each string, or the number of globs if none matches."""
        lengths = pc.binary_length(strings).to_numpy()
        data = np.frombuffer(
            "".join(strings.to_numpy(zero_copy_only=False)).encode(), np.uint8
        )
        offsets = lengths_to_offsets(lengths)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(strings), np.int64)
        batch_size = max(_STATE_WORDS_PER_BATCH // len(self._starts), 1)
        for start in range(0, len(strings), batch_size):
            row_idx = longest_first[start : start + batch_size]
            matches[row_idx] = self._first_final(
                self._run(data, offsets[row_idx], lengths[row_idx])
            )
        return matches

    def _run(
        self, data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the state vector after each string. ``lengths`` must be descending so that unfinished strings come first."""
        states = np.tile(self._starts, (len(offsets), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_active]
            byte = data[offsets[:n_active] + position]
            shifted = active << 1
            shifted[:, 1:] |= active[:, :-1] >> 63
            active &= self._loops[byte]
            active |= shifted & self._enters[byte]
        return states

    def _first_final(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self._finals
        word_idx = (accepted != 0).argmax(axis=1)
        words = accepted[np.arange(len(states)), word_idx]
        return self._final_states.searchsorted(
            64 * word_idx + np.bitwise_count(~words & (words - np.uint64(1)))
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, least significant bit first."""
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)])
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")
