"""Splitting text into pre-tokens with arrays instead of a regular expression.

The split is the common byte-level one: contractions, then runs of letters, of
numbers or of other symbols, each with one blank before it, then white space.
Every character becomes a class. Only an apostrophe depends on more than its
neighbours: it can start a contraction only where a pre-token starts. That is a
small automaton, and each class is a function from state to state. Composing
functions is associative, so the text is cut into lanes that are scanned side by
side and then joined.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import tiktoken

LETTER, NUMBER, SYMBOL, QUOTE, BLANK, SPACE, END = range(7)
# Code points of the Unicode property White_Space, the blank aside.
WHITE_SPACE = (*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

# States after a character: at a start, after a blank, after a letter or number,
# inside a run of symbols, on an apostrophe that starts a pre-token.
AT_START, AFTER_BLANK, IN_WORD, IN_SYMBOLS, ON_QUOTE = range(5)
_STEP = {
    LETTER: (IN_WORD,) * 5,
    NUMBER: (IN_WORD,) * 5,
    SYMBOL: (IN_SYMBOLS,) * 5,
    QUOTE: (ON_QUOTE, IN_SYMBOLS, ON_QUOTE, IN_SYMBOLS, IN_SYMBOLS),
    BLANK: (AFTER_BLANK,) * 5,
    SPACE: (AT_START,) * 5,
    END: (AT_START,) * 5,
}


def code_points(prop: str) -> np.ndarray:
    """All code points with a Unicode property, by the Unicode version of the tokenizer library.

    Python's own tables may be older and lack letters that the library knows.
    """
    matcher = tiktoken.Encoding(
        "bytes", pat_str=rf"\p{{{prop}}}+", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={}
    )
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    return np.frombuffer(bytes(matcher.encode_ordinary(every)).decode().encode("utf-32-le"), dtype=np.uint32)


@lru_cache(maxsize=1)
def class_table() -> np.ndarray:
    """Class of every code point."""
    table = np.full(0x110000, SYMBOL, dtype=np.uint8)
    table[code_points("L")] = LETTER
    table[code_points("N")] = NUMBER
    table[list(WHITE_SPACE)] = SPACE
    table[ord(" ")] = BLANK
    table[ord("'")] = QUOTE
    return table


@lru_cache(maxsize=1)
def transition_functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Function of each class, the composition table of all functions, and each function's value from a start."""
    functions = list(dict.fromkeys(_STEP.values()))
    for f in functions:  # grows until closed under composition
        for g in list(functions):
            for made in (tuple(g[s] for s in f), tuple(f[s] for s in g)):
                if made not in functions:
                    functions.append(made)
    compose = np.array([[functions.index(tuple(g[s] for s in f)) for g in functions] for f in functions], np.uint8)
    return (
        np.array([functions.index(_STEP[c]) for c in range(7)], np.uint8),
        compose,
        np.array([f[AT_START] for f in functions], np.uint8),
    )


def scan_states(classes: np.ndarray) -> np.ndarray:
    """State after every character, starting afresh at the first."""
    of_class, compose, from_start = transition_functions()
    lanes = max(1, int(len(classes) ** 0.5))
    steps = -(-len(classes) // lanes)
    padded = np.full(lanes * steps, END, dtype=np.uint8)
    padded[: len(classes)] = classes
    scanned = np.ascontiguousarray(of_class[padded].reshape(lanes, steps).T)
    flat, width = compose.ravel(), len(compose)
    for k in range(1, steps):
        scanned[k] = flat[scanned[k - 1].astype(np.intp) * width + scanned[k]]
    before = np.empty(lanes, dtype=np.intp)  # everything left of each lane, as one function
    total = int(of_class[END])
    for lane, last in enumerate(scanned[-1].tolist()):
        before[lane] = total
        total = int(compose[total, last])
    whole = flat[before * width + scanned]
    return from_start[whole].T.ravel()[: len(classes)]


def split_pretokens(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """All texts joined, start and end of every pre-token in it, and the number of pre-tokens of each text."""
    joined = "\n".join([*texts, ""])
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64) - 1
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    classes = class_table()[points]
    classes[ends] = END
    states = scan_states(classes)
    # A quote belongs to the symbols, both kinds of white space to one run.
    kind = np.array([LETTER, NUMBER, SYMBOL, SYMBOL, SPACE, SPACE, END], dtype=np.uint8)[classes]
    before = np.concatenate(([END], kind[:-1]))
    after = np.concatenate((kind[1:], [END]))
    blank_before = np.concatenate(([False], classes[:-1] == BLANK))
    is_space = kind == SPACE
    # The last white space before a word leaves its run: as the word's blank, or alone.
    start = np.where(is_space, (before != SPACE) | (after != SPACE) & (after != END), (kind != before) & ~blank_before)
    quotes = np.flatnonzero(states == ON_QUOTE)
    quotes = quotes[classes[quotes] == QUOTE]
    if len(quotes):
        padded = np.concatenate((points, np.zeros(2, np.uint32)))
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), dtype=bool)
        for pair in ("re", "ve", "ll"):
            long |= (one == ord(pair[0])) & (two == ord(pair[1]))
        start[quotes[short | long] + 1] = False
        for follow in (quotes[short] + 2, quotes[long] + 3):
            start[follow[kind[follow] == LETTER]] = True
    start[ends] = True
    marks = np.flatnonzero(start)
    closing = np.searchsorted(marks, ends)  # where each text's end stands among the marks
    counts = np.diff(np.concatenate(([-1], closing))) - 1
    real = np.ones(len(marks), dtype=bool)
    real[closing] = False
    stops = np.concatenate((marks[1:], [len(joined)]))
    return joined, marks[real], stops[real], counts
