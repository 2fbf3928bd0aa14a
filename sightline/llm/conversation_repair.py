"""Repairs the order of roles in conversations by the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, the last one by the assistant. Turns are kept (K), given another role (R),
deleted (D) or inserted empty (I). Blank turns and repeats of an earlier turn must go;
a turn that breaks off in mid-sentence costs extra if it stays. The initials of the edits
in order are the conversation's audit. Of equally cheap audits the least one in ASCII
order is taken.

A backward pass gives the cost of the cheapest edits from every node, a turn together with
what is expected next. Only arcs on cheapest paths are then followed. Nodes are ranked by
the least audit of one letter that starts there, then of two, four, eight letters: each
round joins a node's rank with that of the node its pointer leads to, and doubles the
pointer. The ranks choose between the two ways to begin, with a system turn or without,
and the doubled pointers spell out the audit. All conversations of a batch are ranked at once.

An audit is one string with a letter for each turn, so the marks of a conversation's turns,
one byte each, meet in one task; their texts never do. Long conversations are ranked in
sections from the last one to the first. Texts pass by in order, one batch at a time.

Rows without a conv_id are left out. NULL roles and texts count as a single space. Turns follow the order of ``turn``, NULL
first; turns with the same number that of role and a hash of the text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.llm.work import stored

#: What is expected next: a system turn, a user turn, an assistant turn, a user turn or the end.
SYSTEM, FIRST_USER, ASSISTANT, USER = range(4)
STARTS = (SYSTEM, USER)
#: State after the expected turn, and after an inserted one (no system turn is inserted).
NEXT = np.array([FIRST_USER, ASSISTANT, USER, ASSISTANT])
#: Initials of roles; a turn's mark is 4 times the initial's place (3: another one) plus its fault.
INITIALS = "sua"
WANTED = np.array([0, 1, 2, 1])
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
END = 16
COST_ROLE, COST_DELETE, COST_INSERT, COST_TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60
#: Letters of an audit in ASCII order, behind the mark of its end.
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
#: Turns that are ranked at once.
SECTION = 1 << 16


def marked(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, then ``hash``, ``copy`` (counts equal turns) and ``mark``."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(text).alias("hash"))
    visible = r"[^\x20\x09-\x0D]"
    fault = (F.when(~F.col("text").rlike(visible), BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND))
    initial = F.when(F.substring("role", 1, 1).isin(*INITIALS), F.instr(F.lit(INITIALS), F.substring("role", 1, 1)) - 1).otherwise(3)
    equal = Window.partitionBy("conv_id", "role", "hash").orderBy(F.col("turn").asc_nulls_first())
    return rows.withColumn("copy", F.row_number().over(equal)).withColumn("mark", (4 * initial + fault).cast("byte"))


def costs(marks: np.ndarray, ends: np.ndarray, beyond: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost from each turn and state on, and from the state behind the turn on.

    ``ends`` are the places behind each section's last turn, ``beyond`` the costs from there on.
    """
    here, after = np.empty((len(marks), 4), np.int64), np.empty((len(marks), 4), np.int64)
    costs_here, costs_after, codes = [], [], marks.tolist()
    stop = {int(end): beyond[n].tolist() for n, end in enumerate(ends)}
    now = None
    for i in range(len(codes) - 1, -1, -1):
        s, f, a, u = now = stop.get(i + 1, now)
        costs_after.append(now)
        mark = codes[i]
        if mark == END:
            s, f, a, u = NEVER, NEVER, NEVER, u
        else:
            initial, fault = mark >> 2, mark & 3
            if fault >= BLANK:
                s, f, a, u = s + COST_DELETE, f + COST_DELETE, a + COST_DELETE, u + COST_DELETE
            else:
                extra = COST_TRUNCATED if fault else 0
                s, f, a, u = (min(s + COST_DELETE, f + extra if initial == 0 else NEVER),
                              min(f + COST_DELETE, a + extra + (initial != 1)), min(a + COST_DELETE, u + extra + (initial != 2)),
                              min(u + COST_DELETE, a + extra + (initial != 1)))
        a, u = min(a, u + COST_INSERT), min(u, a + COST_INSERT)
        now = s, min(f, a + COST_INSERT), a, u
        costs_here.append(now)
    here[:], after[:] = costs_here[::-1], costs_after[::-1]
    return here, after


def least_audits(marks: np.ndarray, ends: np.ndarray, beyond: np.ndarray, ranks: np.ndarray):
    """For each section and entry state: cost, rank, exit state and letters of the least cheapest audit.

    ``ranks`` orders the states behind each section. Inserted turns belong to the turn that
    follows, so equal audits have passed equally many turns, and states behind a section only
    ever meet each other.
    """
    here, after = costs(marks, ends, beyond)
    n, sections = len(marks), len(ends)
    fault, initial, over = (marks & 3)[:, None], (marks >> 2)[:, None], (marks == END)[:, None]
    stays = np.where(fault == TRUNCATED, COST_TRUNCATED, 0)
    behind = 4 * np.arange(1, n + 1)
    behind[ends - 1] = 4 * n + 4 * np.arange(sections)
    behind, level = behind[:, None], 4 * np.arange(n)[:, None]
    state, keep = np.arange(4), initial == WANTED
    possible = ~over & (fault < BLANK)
    # Optimal arcs in the order of their letters; no two arcs of a node share one.
    arcs = [(over & (state == USER) & (here == after), behind + state),
            (~over & (here == after + COST_DELETE), behind + state),
            ((state != SYSTEM) & (here == here[:, NEXT] + COST_INSERT), level + NEXT),
            (possible & keep & (here == after[:, NEXT] + stays), behind + NEXT),
            (possible & ~keep & (state != SYSTEM) & (here == after[:, NEXT] + stays + COST_ROLE), behind + NEXT)]
    reachable = here < NEVER
    letter = np.argmax(np.stack([found for found, _ in arcs]), axis=0)
    to = np.choose(letter, [np.broadcast_to(target, (n, 4)) for _, target in arcs])
    self = np.arange(4 * (n + sections))
    pointer = np.where(np.append(reachable.ravel(), np.zeros(4 * sections, bool)), np.append(to.ravel(), self[4 * n:]), self)
    rank = np.append(letter.ravel(), len(LETTERS) + ranks.ravel())
    length = (pointer != self).astype(np.int64)
    doubled = [pointer]
    while (pointer[pointer] != pointer).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        length = length + length[pointer]
        pointer = pointer[pointer]
        doubled.append(pointer)
    begins = np.append(0, ends[:-1])
    entries = (4 * begins[:, None] + state).ravel()
    steps = length[entries]
    at = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    node = np.repeat(entries, steps)
    for k, jump in enumerate(doubled):
        node = np.where(at >> k & 1, jump[node], node)
    spelled, cuts = LETTERS[letter.ravel()[node]].tobytes(), np.append(0, np.cumsum(steps)).tolist()
    # Ranks that tell the entry states of a section apart also hold for what lies beyond it.
    final = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
    audits = [spelled[a:b] for a, b in zip(cuts, cuts[1:])]
    return (here[begins], final[entries].reshape(-1, 4), (pointer[entries] & 3).reshape(-1, 4), audits)


def cheapest_audits(conversations: list[np.ndarray]) -> list[tuple[int, str]]:
    """Cost and audit of each conversation, given the marks of its turns."""
    parts = [[marks[i:i + SECTION] for i in range(0, len(marks), SECTION)] for marks in
             (np.append(marks, END) for marks in conversations)]
    beyond, ranks = np.zeros((len(parts), 4), np.int64), np.zeros((len(parts), 4), np.int64)
    found = [[] for _ in parts]
    for wave in range(max(map(len, parts), default=0)):
        some = [n for n, sections in enumerate(parts) if len(sections) > wave]
        sections = [parts[n][-1 - wave] for n in some]
        cost, rank, leave, audits = least_audits(np.concatenate(sections).astype(np.int64), np.cumsum([*map(len, sections)]),
                                                 beyond[some], ranks[some])
        beyond[some], ranks[some] = cost, rank
        for i, n in enumerate(some):
            found[n].append((leave[i], audits[4 * i:4 * i + 4]))
    result = []
    for n, sections in enumerate(found):
        state = min(STARTS, key=lambda q: (beyond[n, q], ranks[n, q]))
        cost, letters = int(beyond[n, state]), []
        for leave, audits in reversed(sections):
            letters.append(audits[state])
            state = leave[state]
        result.append((cost, b"".join(letters)[:-1].decode()))
    return result


def whole_conversations(batches):
    """Tables of whole conversations from batches in the order of conv_id."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= SECTION and held[0].column("conv_id")[0] != batch.column("conv_id")[-1]:
            table = pa.Table.from_batches(held)
            ids = table.column("conv_id").to_numpy()
            cut = int(np.searchsorted(ids, ids[-1]))
            yield table.slice(0, cut)
            held, size = table.slice(cut).to_batches(), len(table) - cut
    if size:
        yield pa.Table.from_batches(held)


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of the cheapest repair and its audit.

    gaps counts turn numbers that are missing, blank, duplicate and truncated turns by their
    first fault, and illegal neighbours whose roles may not follow each other.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "hash", "copy"]
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def rows(batches):
        for table in whole_conversations(batches):
            ids, marks = table.column("conv_id").to_numpy(), table.column("mark").to_numpy()
            known, turn = table.column("turn").is_valid().to_numpy(), table.column("turn").fill_null(0).to_numpy()
            begins = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            fault, initial = marks & 3, marks >> 2
            follows = np.append(False, ids[1:] == ids[:-1])
            before, turn_before = np.append(3, initial[:-1]), np.append(0, turn[:-1])
            legal = (initial == 1) & ((before == 0) | (before == 2)) | (initial == 2) & (before == 1)
            # Between two known turn numbers in a row lie so many missing ones.
            missing = np.where(follows & known & np.append(False, known[:-1]), np.maximum(turn - turn_before - 1, 0), 0)
            sums = [np.add.reduceat(x.astype(np.int64), begins) for x in
                    (missing, fault == BLANK, fault == DUPLICATE, fault == TRUNCATED, follows & ~legal)]
            cost, audit = zip(*cheapest_audits(np.split(marks, begins[1:])))
            yield pa.record_batch([pa.array(ids[begins]), *map(pa.array, (*sums, cost)), pa.array(audit)], ["conv_id", *counts, "audit"])

    return (marked(turns).select("conv_id", "turn", "role", "hash", "copy", "mark").repartition("conv_id")
            .sortWithinPartitions(*order).select("conv_id", "turn", "mark")
            .mapInArrow(rows, f"conv_id long, {', '.join(f'{name} long' for name in counts)}, audit string"))


def repaired(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns of repaired conversations, in order: conv_id, edit, role and text.

    ``found`` holds the audits. Turns that were inserted have an empty text. Conversations lie
    whole and in order within a partition.
    """
    own = turns.where("conv_id is not null").select("conv_id", F.lit(1).alias("kind"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                       F.coalesce("text", F.lit(" ")).alias("text"))
    plans = found.select("conv_id", F.lit(0), F.lit(None).cast("long"), F.lit(""), "audit")
    order = ["conv_id", "kind", F.col("turn").asc_nulls_first(), "role", F.xxhash64("text")]

    def rows(batches):
        audit, at, expected = "", 0, USER

        def insertions():
            nonlocal at, expected
            while at < len(audit) and audit[at] == "I":
                out.append((conversation, "I", "assistant" if expected == ASSISTANT else "user", ""))
                at, expected = at + 1, int(NEXT[expected])

        conversation, out = None, []
        for batch in batches:
            for conv_id, kind, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "kind", "role", "text"))):
                if not kind:
                    insertions()
                    conversation, audit, at = conv_id, text, 0
                    expected = SYSTEM if (len(text) - text.count("D")) % 2 else USER
                    continue
                insertions()
                edit, at = audit[at], at + 1
                if edit != "D":
                    out.append((conv_id, edit, role if edit == "K" else "assistant" if expected == ASSISTANT else "user", text))
                    expected = int(NEXT[expected])
            if out:
                yield pa.record_batch([pa.array(column) for column in zip(*out)], ["conv_id", "edit", "role", "text"])
                out = []
        insertions()
        if out:
            yield pa.record_batch([pa.array(column) for column in zip(*out)], ["conv_id", "edit", "role", "text"])

    return (own.union(plans).repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "kind", "role", "text")
            .mapInArrow(rows, "conv_id long, edit string, role string, text string"))


def digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its lines ``role:text``, for what ``repaired`` returns."""

    def rows(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "role", "text"))):
                if conv_id != current or state is None:
                    done.append((current, state))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            done = [(key, value.hexdigest()) for key, value in done if value]
            if done:
                yield pa.record_batch([pa.array(column) for column in zip(*done)], ["conv_id", "repaired_sha256"])
        if state:
            yield pa.record_batch([pa.array([current]), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])

    return turns.select("conv_id", "role", "text").mapInArrow(rows, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for each conv_id of ``conversations``.

    One without turns has zeros, an empty audit and the digest of an empty text.
    """
    found = stored(audits(turns), "conversation-audits")
    counts = [name for name in found.columns if name not in ("conv_id", "audit")]
    empty = hashlib.sha256().hexdigest()
    return (conversations.select("conv_id").distinct().join(found, "conv_id", "left")
            .join(digests(repaired(turns, found)), "conv_id", "left")
            .select("conv_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256")))
