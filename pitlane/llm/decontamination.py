"""Removing benchmark passages from documents with a suffix automaton.

The automaton accepts every run of words inside any benchmark item. Documents
stream through it word by word, which gives the longest matching run that ends
at each word. Where that run holds a window of an item (``window`` consecutive
words, or a whole shorter item), its words are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.tables import dealt_by_size, read_block, read_table, saved_blocks

WINDOW = 10
# Documents with a larger share of hit words are dropped, not trimmed.
MAX_COVERAGE = 0.5
# UTF-8 bytes of item text in one automaton; a larger benchmark takes several.
BLOCK_BYTES = 1 << 20
# Documents that a task holds while several automata go over them.
PIECE_BYTES = 64 << 20

# Words are runs of digits, ASCII letters and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(
    c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower()
)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class SuffixAutomaton:
    """All runs of words of a set of items, with the windows that each state ends."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.edges: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        texts = [(name, words) for name, text in items if (words := split_words(text))]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: For each state its windows: number of words and the items that hold them.
        self.windows: list[dict[int, set[str]]] = [{} for _ in self.edges]
        for name, words in texts:
            self._mark(name, words, min(window, len(words)))
        #: The shortest match that ends a window in each state.
        self.least = [0] * len(self.edges)
        never = 1 << 60
        for state in sorted(range(len(self.edges)), key=self.length.__getitem__):
            above = self.least[self.link[state]] if state else never
            self.least[state] = min([above, *self.windows[state]])

    def _extend(self, last: int, word: bytes) -> int:
        known = self.edges[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        state = self._state({}, self.length[last] + 1, 0)
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.edges[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        return state

    def _state(self, edges: dict[bytes, int], length: int, link: int) -> int:
        self.edges.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.edges) - 1

    def _split(self, last: int, word: bytes, known: int) -> int:
        """A state of its own for the shorter runs of ``known`` that extend ``last``."""
        short = self._state(dict(self.edges[known]), self.length[last] + 1, self.link[known])
        self.link[known] = short
        while last >= 0 and self.edges[last].get(word) == known:
            self.edges[last][word] = short
            last = self.link[last]
        return short

    def _mark(self, name: str, words: list[bytes], window: int) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self.edges[state][word]
            if end >= window:
                at = state
                while self.length[self.link[at]] >= window:
                    at = self.link[at]
                self.windows[at].setdefault(window, set()).add(name)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside windows (start, end), merged, and the items they come from."""
        edges, link, size, least = self.edges, self.link, self.length, self.least
        state = length = 0
        ends = []
        for end, word in enumerate(words, 1):
            follow = edges[state].get(word)
            if follow is None:
                while state and word not in edges[state]:
                    state = link[state]
                length = size[state]
                follow = edges[state].get(word)
                if follow is None:
                    length = 0
                    continue
            state = follow
            length += 1
            if length >= least[state]:
                ends.append((end, state, length))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for end, state, length in ends:
            longest = 0
            while state > 0:
                for window, names in self.windows[state].items():
                    if window <= length:
                        longest = max(longest, window)
                        found |= names
                state = link[state]
            spans.append((end - longest, end))
        return merged(spans), found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans as a sorted list without overlaps or spans that touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        while out and start <= out[-1][1]:
            last = out.pop()
            start, end = min(start, last[0]), max(end, last[1])
        out.append((start, end))
    return out


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the characters from the first to the last word of each span."""
    words = [m.span() for m in WORD.finditer(text)]
    parts, at = [], 0
    for start, end in spans:
        parts.append(text[at:words[start][0]])
        at = words[end - 1][1]
    return "".join([*parts, text[at:]])


FOUND = "struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>"
_FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def _automaton(folder: str, window: int) -> SuffixAutomaton:
    items = read_block(folder)
    return SuffixAutomaton(list(zip(items.column("name").to_pylist(), items.column("text").to_pylist())), window)


def _in_pieces(batches: Iterator[pa.RecordBatch], piece_bytes: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of at least ``piece_bytes``, but for the last."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= piece_bytes:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _scan(folders: list[str], window: int):
    """Adds what the items of all ``folders`` hit in each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        if len(folders) < 2:
            automaton = _automaton(folders[0], window) if folders else SuffixAutomaton([], window)
        # With several automata, each is built once for many texts and then makes room for the next.
        for table in _in_pieces(batches, PIECE_BYTES if len(folders) > 1 else 0):
            found: list[dict] = [{"spans": [], "items": set()} for _ in range(len(table))]
            for folder in folders or [None]:
                current = automaton or _automaton(folder, window)
                for row, text in zip(found, table.column("text")):
                    words = split_words(text.as_py())
                    spans, names = current.scan(words)
                    row["n_words"] = len(words)
                    row["spans"] += spans
                    row["items"] |= names
            rows = [
                {
                    "n_words": row["n_words"],
                    "spans": [{"start": a, "end": b} for a, b in merged(row["spans"])],
                    "items": sorted(row["items"]),
                }
                for row in found
            ]
            yield from table.append_column("found", pa.array(rows, _FOUND_ARROW)).to_batches()

    return run


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    carry: list[str] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """(document, text, found) for each row of ``docs``.

    ``document`` is a struct of the columns in ``carry`` (all but the text by
    default). ``found`` has the number of words, the hit spans (in words, end
    exclusive) and the sorted ids of items with a window in the text. Null texts
    and items have no words. An item without an id is named by empty text.
    Repeated rows are all returned. A task reads each text whole, however long.
    """
    rest = carry or [name for name in docs.columns if name != text_col]
    columns = [F.col(f"`{name}`") for name in rest] or [F.lit(None).cast("int").alias("none")]
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"), F.col(item_text_col).alias("text")
    )
    folders = list(saved_blocks(dealt_by_size(items, "text", block_bytes), "benchmark", "block").values())
    texts = docs.select(F.struct(*columns).alias("document"), F.col(text_col).alias("text"))
    schema = texts.select("*", F.lit(None).cast(FOUND).alias("found")).schema
    return texts.mapInArrow(_scan(folders, window), schema)


def _trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            spans = [(s["start"], s["end"]) for s in found["spans"]]
            texts.append(without_words(text, spans) if spans else text)
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", pa.array(texts, pa.string()))


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    max_coverage: float = MAX_COVERAGE,
    **settings,
) -> DataFrame:
    """``docs`` without benchmark passages, and without documents that mostly consist of them.

    Null and empty texts, and texts without such passages, stay as they are.
    """
    found = find_contamination(docs, benchmark, text_col, **settings)
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    stay = found.where(hit <= max_coverage * F.col("found.n_words"))
    trimmed = stay.mapInArrow(_trim, stay.schema)
    return trimmed.select(*(
        F.col("text").alias(text_col) if name == text_col else F.col("document")[name].alias(name)
        for name in docs.columns
    ))


def contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie inside benchmark windows, and the items concerned."""
    found = find_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
        carry=["doc_id"],
    )
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "document.doc_id",
        "found.n_words",
        hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
