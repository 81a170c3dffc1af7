"""Repair conversations whose turns are missing, repeated, cut off or under the wrong role.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Each turn is kept (K), given another role (R) or deleted (D), and empty
turns may be inserted (I) anywhere. The cheapest edits are taken; of several equally cheap
ones, those whose letters in a row, the audit, come first in ASCII order.

For each role that a repaired conversation can end with so far, only the best audit is
kept. Audits share their beginnings: each is a chain of nodes, one a letter. Two of equal
cost are compared by searching for their longest common beginning, in steps of powers of
two through the chains, by hashes. Equal hashes are checked on the letters themselves.

A conversation is read in order by one task, as its audit and its hash need every turn
before. It is not held in memory: once all audits in question begin alike, that part is
final and its turns are given out. Only a 16-byte digest of each turn stays, to find
repetitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.batches import limit_text_batches

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Turns taken in before it is looked up which edits are final.
TURNS_AT_ONCE = 512

SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
ROLE_OF = {"u": "user", "a": "assistant"}
#: Which role may follow, by first letter; nothing stands for the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: What it costs at most to go on from one last role as if it were another: the turns it
#: takes in between are inserted, and a system turn that no longer fits is deleted.
DETOURS = {
    "": {"s": 0, "u": INSERT, "a": 0},
    "s": {"": 2 * INSERT + DELETE, "u": INSERT, "a": 2 * INSERT},
    "u": {"": INSERT + DELETE, "s": INSERT, "a": INSERT},
    "a": {"": DELETE, "s": 0, "u": INSERT},
}

#: The search sees a turn as its role's first letter, in upper case if the text is cut off.
#: Other roles are "-" or "+", and turns that must go are "x".
UNUSABLE, OTHER, OTHER_CUT_OFF = "x", "-", "+"

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
    " audit string, repaired_sha256 string"
)
TURNS = "conv_id long, position long, role string, text string"


class Audit:
    """The last letter of an audit, linked to all before it."""

    __slots__ = ("letter", "depth", "hash", "up")
    BASE, MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self, letter: str = "", before: Audit | None = None):
        self.letter = letter
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * self.BASE + ord(letter)) % self.MODULUS if before else 0
        # The audits 1, 2, 4, ... letters shorter.
        self.up = [before] if before else []
        while self.up and len(self.up) <= len(self.up[-1].up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def cut(self, depth: int) -> Audit:
        """The first ``depth`` letters."""
        node = self
        while node.depth > depth:
            node = node.up[(node.depth - depth).bit_length() - 1]
        return node

    def letters(self, start: Audit) -> str:
        """The letters that follow ``start``."""
        found, node = [], self
        while node is not start:
            found.append(node.letter)
            node = node.up[0]
        return "".join(reversed(found))


def first_difference(x: Audit, y: Audit) -> tuple[Audit, Audit]:
    """Both audits up to the first letter in which they differ; equal ones if one begins the other."""
    depth = min(x.depth, y.depth)
    x, y = x.cut(depth), y.cut(depth)
    found = x, y
    if x.hash != y.hash:
        for step in reversed(range(len(x.up))):
            if step < len(x.up) and x.up[step].hash != y.up[step].hash:
                x, y = x.up[step], y.up[step]
        found, x, y = (x, y), x.up[0], y.up[0]
    while x is not y:  # the hashes are equal, the nodes are not: look at the letters
        if x.letter != y.letter:
            found = x, y
        x, y = x.up[0], y.up[0]
    return found


class Repair:
    """The cheapest edits for the turns seen so far, by the role that the result ends with."""

    def __init__(self):
        self.start = Audit()
        self.best: dict[str, tuple[int, Audit]] = {"": (0, self.start)}
        self._insert()

    def _offer(self, role: str, cost: int, letter: str, before: Audit) -> None:
        if role in self.best:
            known, audit = self.best[role]
            if cost > known:
                return
            offered = Audit(letter, before)
            if cost == known:
                a, b = first_difference(offered, audit)
                if a.letter >= b.letter:
                    return
            self.best[role] = cost, offered
        else:
            self.best[role] = cost, Audit(letter, before)

    def _insert(self) -> None:
        for _ in range(2):  # a third turn would lead back to a role that is there already
            for role, (cost, audit) in list(self.best.items()):
                self._offer(FOLLOWS[role][-1], cost + INSERT, "I", audit)

    def add(self, turn: str) -> None:
        """Take in one turn, as its role's letter or ``UNUSABLE``."""
        before, self.best = self.best, {}
        cut_off = TRUNCATED if turn.isupper() or turn == OTHER_CUT_OFF else 0
        for role, (cost, audit) in before.items():
            self._offer(role, cost + DELETE, "D", audit)
            if turn == UNUSABLE:
                continue
            for following in FOLLOWS[role]:
                if following == turn.lower():
                    self._offer(following, cost + cut_off, "K", audit)
                elif following in ROLE_OF:
                    self._offer(following, cost + cut_off + REROLE, "R", audit)
        self._insert()
        costs = {role: cost for role, (cost, _) in self.best.items()}
        for role, cost in costs.items():
            if any(costs[other] + DETOURS[other][role] < cost for other in costs if other != role):
                del self.best[role]  # whatever follows, another audit ends up cheaper

    def finish(self) -> int:
        """Keep only the best sound result, and return its cost."""
        ends = [self.best[role] for role in ("", "a") if role in self.best]
        best = ends[0]
        for cost, audit in ends[1:]:
            if cost < best[0]:
                best = cost, audit
            elif cost == best[0]:
                a, b = first_difference(audit, best[1])
                best = (cost, audit) if a.letter < b.letter else best
        self.best = {"": best}
        return best[0]

    def settle(self) -> str:
        """The letters with which all remaining audits go on; they are final and forgotten."""
        audits = [audit for _, audit in self.best.values()]
        common = audits[0]
        for audit in audits[1:]:
            a, b = first_difference(common, audit)
            common = a if a is b else a.up[0]
        final = common.letters(self.start)
        # Start anew from there, still with shared beginnings, so that old nodes can go.
        rests = {role: (cost, audit.letters(common)) for role, (cost, audit) in self.best.items()}
        nodes = {"": Audit()}
        for _, rest in rests.values():
            for end in range(1, len(rest) + 1):
                if rest[:end] not in nodes:
                    nodes[rest[:end]] = Audit(rest[end - 1], nodes[rest[: end - 1]])
        self.start = nodes[""]
        self.best = {role: (cost, nodes[rest]) for role, (cost, rest) in rests.items()}
        return final


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of a whole conversation."""
    repair = Repair()
    for turn in turns:
        repair.add(turn)
    return repair.finish(), repair.settle()


class Conversation:
    """Takes turns in order, counts their faults and hands repaired turns to ``give``."""

    def __init__(self, give: Callable[[str, str], None]):
        self.give = give
        self.waiting: list[tuple[str, str]] = []
        self.turns: list[str] = []
        self.repair: Repair | None = None
        self.seen: set[bytes] = set()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.first = self.last = None
        self.numbers = 0
        self.role_before = self.repaired_role = ""
        self.audit: list[str] = []

    def add(self, number: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        if number is not None:
            self.first = number if self.first is None else self.first
            self.numbers += number != self.last
            self.last = number
        if self.turns or self.audit or self.repair:
            self.faults["illegal"] += self.role_before + role[:1] not in ("su", "ua", "au")
        self.role_before = role[:1]
        visible = text.strip(SPACE)
        turn = role[:1] if role[:1] in ("s", "u", "a") else OTHER
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not visible:
            self.faults["blank"] += 1
            turn = UNUSABLE
        elif digest in self.seen:
            self.faults["duplicate"] += 1
            turn = UNUSABLE
        elif visible[-1] not in SENTENCE_ENDS:
            self.faults["truncated"] += 1
            turn = OTHER_CUT_OFF if turn == OTHER else turn.upper()
        self.seen.add(digest)
        self.turns.append(turn)
        self.waiting.append((role, "" if turn == UNUSABLE else text))
        if len(self.turns) >= TURNS_AT_ONCE:
            self._take_in()
            self._apply(self.repair.settle())

    def _take_in(self) -> None:
        self.repair = self.repair or Repair()
        for turn in self.turns:
            self.repair.add(turn)
        self.turns = []

    def _apply(self, letters: str) -> None:
        """Give out the turns that these edits leave."""
        self.audit.append(letters)
        waiting = iter(self.waiting)
        for letter in letters:
            role, text = ("", "") if letter == "I" else next(waiting)
            if letter == "D":
                continue
            if letter != "K":
                role = ROLE_OF["a" if self.repaired_role == "u" else "u"]
            self.repaired_role = role[:1]
            self.give(role, text)
        self.waiting = list(waiting)

    def finish(self) -> tuple[int, ...]:
        """(gaps, blank, duplicate, truncated, illegal, cost)"""
        if self.repair:
            self._take_in()
            cost, letters = self.repair.finish(), self.repair.settle()
        else:
            cost, letters = cheapest_edits("".join(self.turns))
        self._apply(letters)
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.faults.values(), cost


def _in_order(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns in one partition, by number; equal numbers by role, then text."""
    limit_text_batches(conversations.sparkSession)
    own = conversations.select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("number"),
        F.col("role").alias("by"), F.col("text").alias("txt"),
    )
    return own.repartition("conv").sortWithinPartitions("conv", "number", "by", "txt")


def _grouped(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bool, int | None, tuple]]:
    """(starts a conversation, conversation, turn) for every row."""
    nothing = object()
    current = nothing
    for batch in batches:
        for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            yield current is nothing or conv != current, conv, turn
            current = conv


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it and a hash of the result.

    ``gaps`` counts turn numbers missing between the first and the last. Each turn has one
    fault at most: blank, else a repetition of an earlier turn's role and text, else cut
    off before the end of a sentence. ``illegal`` counts neighbouring turns whose roles
    cannot follow each other. The hash is that of the repaired ``role:text`` lines.

    Turns without a number come first. A null text is blank, and a null or unknown role
    can't be kept. Rows without a conversation id belong to one conversation. Other columns
    are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def close() -> None:
            counts = conversation.finish()
            rows.append((conv_id, *counts, "".join(conversation.audit), digest.hexdigest()))

        conversation = None
        for starts, conv, turn in _grouped(batches):
            if starts:
                if conversation:
                    close()
                if len(rows) >= 10_000:
                    yield _batch(rows, REPORT)
                    rows.clear()
                conv_id, digest = conv, hashlib.sha256()
                conversation = Conversation(_hash_lines(digest))
            conversation.add(*turn)
        if conversation:
            close()
            yield _batch(rows, REPORT)

    return _in_order(conversations).mapInArrow(report, REPORT)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The turns of all repaired conversations, numbered from 0.

    See :func:`repair_report` for how rows are read. A conversation that repair leaves
    empty has no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        position, conv_id = 0, None

        def give(role: str, text: str) -> None:
            nonlocal position
            rows.append((conv_id, position, role, text))
            position += 1

        conversation = None
        for starts, conv, turn in _grouped(batches):
            if starts:
                if conversation:
                    conversation.finish()
                conversation, conv_id, position = Conversation(give), conv, 0
            conversation.add(*turn)
            if len(rows) >= 1000:
                yield _batch(rows, TURNS)
                rows.clear()
        if conversation:
            conversation.finish()
            yield _batch(rows, TURNS)

    return _in_order(conversations).mapInArrow(repair, TURNS)


def _hash_lines(digest) -> Callable[[str, str], None]:
    """Adds lines ``role:text`` to a hash, with line breaks between them."""
    between = b""

    def add(role: str, text: str) -> None:
        nonlocal between
        digest.update(between + f"{role}:{text}".encode())
        between = b"\n"

    return add


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    columns = zip(*rows) if rows else [()] * len(fields)
    arrays = [pa.array(list(c), types[kind]) for c, (_, kind) in zip(columns, fields)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])
