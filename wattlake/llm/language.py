"""Language identification by cross-parsing entropy.

Each language is a suffix automaton of a sample of its labelled text. A text is cut,
from left to right, into the longest phrases that occur in the sample; the better the
sample's language fits, the longer the phrases and the fewer of them. The language
with the fewest phrases, each weighted by the bits that a position in the sample
takes, wins.

Long texts are parsed in windows of ``WINDOW`` letters, thousands of them in lockstep. Each
window is then parsed again from the state in which the one before it ended, up to where both
parses begin a phrase at the same letter, so the phrases are those of the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.llm.storage import computed
from wattlake.llm.words import slices

#: Labelled documents learned per language, at most; shorter ones than this are preferred.
SAMPLE_DOCS = 32
SHORT_CHARS = 2000
WINDOW = 256
LANES = 8192
UNDETERMINED = "und"


def language_samples(docs: DataFrame, rows: int = SAMPLE_DOCS) -> tuple[tuple[str, str], ...]:
    """(language, sample text) per value of ``lang``, from rows with a label and letters.

    Up to ``rows`` whole texts per language are learned: its documents are dealt into that
    many buckets by a hash of their id, and each bucket gives one. Texts of up to
    ``SHORT_CHARS`` characters come first, so that the samples stay small.
    """
    spread = F.xxhash64("doc_id")
    first = F.struct(F.length("text") > SHORT_CHARS, spread, "text")
    chosen = (
        docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .groupBy("lang", F.pmod(spread, F.lit(rows)).alias("bucket"))
        .agg(F.min_by("text", first).alias("text"))
    )
    samples: dict[str, list[str]] = {}
    for r in chosen.orderBy("lang", "bucket").collect():
        samples.setdefault(r.lang, []).append(r.text)
    return tuple((lang, "\n".join(texts)) for lang, texts in samples.items())


def identify_language(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """The language of every whole text.

    Returns ``docs`` with a struct ``language``: ``lang_pred`` and ``score``, the probability
    of that language among those sampled. A column of that name is replaced. A text that is NULL or has
    no letter gets ``und`` and score 0, as does every text when there are no samples.
    Equal phrase counts go to the language that sorts first.
    """
    languages = [lang for lang, _ in samples]

    def identify(texts: pa.Array) -> dict:
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not languages:
            return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
        codes, automata = _parsers(samples)
        bits = np.concatenate([_bits(d, o, codes, automata) for _, d, o in slices(pc.utf8_lower(texts))])
        best = bits.argmin(axis=1)
        odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return {
            "lang_pred": np.where(letters, np.array(languages, dtype=object)[best], UNDETERMINED),
            "score": np.where(letters, 1 / odds, 0.0),
        }

    return computed(docs, "language", [F.col("text").cast("string")], identify, "lang_pred string, score double")


@lru_cache(maxsize=1)
def _parsers(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[tuple[np.ndarray, float]]]:
    """Byte codes, and each language's transition table with the bits of a position.

    Code 0 stands for everything between letters, code 1 for bytes no sample has.
    """
    joined = [np.frombuffer(text.lower().encode(), np.uint8) for _, text in samples]
    seen = np.unique(np.concatenate(joined))
    letters = [b for b in seen.tolist() if b >= 0x80 or ord("a") <= b <= ord("z")]
    codes = np.zeros(256, np.uint8)
    codes[0x80:] = codes[ord("a") : ord("z") + 1] = 1
    codes[letters] = np.arange(2, len(letters) + 2)
    automata = []
    for data in joined:
        text, _ = _letters(data, np.array([0, len(data)]), codes)
        automata.append((_transitions(text.tolist(), len(letters) + 2), np.log2(len(text) + 1)))
    return codes, automata


def _letters(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coded text in which every run of non-letters is one code 0."""
    coded = codes[data]
    wanted = np.ones(len(coded), bool)
    wanted[1:] = (coded[1:] != 0) | (coded[:-1] != 0)
    places = np.concatenate([[0], np.cumsum(wanted)])
    return coded[wanted], places[offsets]


def _transitions(text: list[int], codes: int) -> np.ndarray:
    """Transition table of the text's suffix automaton, complete for parsing.

    Entry ``[state, code]`` is the next state. Where a new phrase begins (from the start, or
    where the phrase cannot go on) it is the complement (~) of the state that the code leads
    to from the start.
    """
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] > length[p] + 1:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    table = np.empty((len(step), codes), np.int32)
    table[:] = [~step[0].get(c, 0) for c in range(codes)]
    for state, after in enumerate(step[1:], 1):
        table[state, list(after)] = list(after.values())
    return table


def _bits(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray, automata: list) -> np.ndarray:
    """Bits that each row's phrases take under each language."""
    coded, offsets = _letters(data, offsets, codes)
    out = np.zeros((len(offsets) - 1, len(automata)))
    for k, (table, bits) in enumerate(automata):
        before = np.concatenate([[0], np.cumsum(phrase_starts(coded, offsets, table))])
        out[:, k] = np.diff(before[offsets]) * bits
    return out


def phrase_starts(coded: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether a phrase begins at each letter, every row parsed from left to right."""
    windows = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(windows)), windows)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = offsets[:-1][row] + nth * WINDOW
    size = np.minimum(offsets[1:][row] - start, WINDOW)
    begins = np.zeros(len(coded), bool)
    end = _parsed(coded, start, size, table, begins)
    _joined(coded, start, size, nth > 0, table, begins, end)
    return begins


def _parsed(coded: np.ndarray, start: np.ndarray, size: np.ndarray, table: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Parse every window on its own: marks where phrases begin and returns the last states."""
    width, flat = table.shape[1], table.ravel()
    order = np.argsort(-size, kind="stable")
    end = np.zeros(len(start), np.int32)
    for at in range(0, len(order), LANES):
        lanes = order[at : at + LANES]
        first, sizes = start[lanes], size[lanes]
        state = np.zeros(len(lanes), np.int32)
        for t, n in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]), "left")):
            place = first[:n] + t
            step = flat[state[:n] * width + coded[place]]
            begun = step < 0
            begins[place] = begun
            state[:n] = np.where(begun, ~step, step)
        end[lanes] = state
    return end


def _joined(
    coded: np.ndarray,
    start: np.ndarray,
    size: np.ndarray,
    follows: np.ndarray,
    table: np.ndarray,
    begins: np.ndarray,
    end: np.ndarray,
) -> None:
    """Correct ``begins`` to the phrases of whole texts.

    A window that follows another is parsed from that one's last state, until a phrase
    begins where one began before: from there on nothing changes. Most windows get there
    soon. The few that don't, in texts that repeat themselves, are followed letter by letter.
    """
    width, flat = table.shape[1], table.ravel()
    lanes = np.flatnonzero(follows)
    state, changed = end[lanes - 1], []
    for t in range(WINDOW):
        over = size[lanes] == t
        if over.any():
            changed.append(lanes[over][end[lanes[over]] != state[over]])
            end[lanes[over]] = state[over]
            lanes, state = lanes[~over], state[~over]
        if not len(lanes):
            break
        place = start[lanes] + t
        step = flat[state * width + coded[place]]
        begun = step < 0
        apart = ~(begun & begins[place])
        begins[place] = begun
        lanes, state = lanes[apart], np.where(begun, ~step, step)[apart]
    changed.append(lanes[end[lanes] != state])
    end[lanes] = state

    steps, letters, marks = memoryview(flat), memoryview(np.ascontiguousarray(coded)), memoryview(begins.view(np.uint8))
    for window in np.sort(np.concatenate(changed) + 1).tolist():
        while window < len(start) and follows[window]:
            now, at = int(end[window - 1]), int(start[window])
            for place in range(at, at + int(size[window])):
                now = steps[now * width + letters[place]]
                if now < 0:
                    now = ~now
                    if marks[place]:
                        break
                    marks[place] = 1
                else:
                    marks[place] = 0
            else:
                if end[window] != now:
                    end[window] = now
                    window += 1
                    continue
            break
