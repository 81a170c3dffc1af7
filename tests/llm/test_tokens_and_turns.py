"""Token counts, token alignment and conversation repair, against plain versions.

All texts and conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfline.llm import conversation_repair as repair
from shelfline.llm import token_alignment as alignment
from shelfline.llm import token_counts

ODD_TEXTS = st.lists(
    st.sampled_from([*"ab é'ßΣ1.,!?日ﬁ́▁　\xa0\x85\x1c\t\n", " ", "  ", " the", " word", "<|endoftext|>"]), max_size=14
).map("".join)
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def counter(request):
    path = tokenizer_path(request.param)
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return token_counts.TokenCounter(path), model.encode
    plain = Tokenizer.from_file(path)
    return token_counts.TokenCounter(path), lambda text: plain.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.none() | ODD_TEXTS, max_size=4), batch_bytes=st.sampled_from([5, 40, 1 << 20]))
def test_counts_equal_the_library_on_whole_texts(counter, texts, batch_bytes):
    ours, plain = counter
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_counts, "BATCH_BYTES", batch_bytes)
        assert ours.count(pa.array(texts, pa.string())) == [len(plain(t)) if t else 0 for t in texts]


def test_token_counts_of_a_table(spark):
    long_text = "two words " * 150_000
    rows = [(1, "One, two!", 7), (2, None, 7), (3, "", 7), (3, "", 7), (4, long_text, 7), (None, "é", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    path = tokenizer_path("word_bpe_49k.json")
    got = Counter(map(tuple, token_counts.count_tokens(docs, path, limit=4).collect()))
    assert got == Counter([
        (1, 9, 4, False), (2, 0, 0, False), (3, 0, 0, False), (3, 0, 0, False),
        (4, 1_500_000, 300_000, True), (None, 2, 1, False),
    ])
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


PAIR = tokenizer_path(FILES[1]), tokenizer_path(FILES[2])


@pytest.fixture(scope="module")
def aligner():
    return alignment.Aligner(alignment.TokenizerPair(*PAIR))


def aligned_plainly(pair, text):
    """(tokens of A, tokens of B, groups as text, linked id pairs), token by token."""
    raw = (" " + text).encode()
    sides = []
    ids_a = pair.a.encode(" " + text, add_special_tokens=False).ids
    for ids, names in ((ids_a, pair.bytes_a), (pair.b.encode(text), pair.bytes_b)):
        ends = list(itertools.accumulate(len(names[i]) for i in ids))
        if not text or b"".join(names[i] for i in ids) != raw:
            return 0, 0, "", []
        sides.append(list(zip(ids, ends)))
    a, b = sides
    groups, links, start = [], [], 0
    for end in sorted({e for _, e in a} & {e for _, e in b}):
        own = [[i for i, e in side if start < e <= end] for side in sides]
        groups.append("|".join(",".join(map(str, ids)) for ids in own))
        links.append((own[0][-1], own[1][-1]))
        start = end
    return len(a), len(b), ";".join(groups), links


@settings(max_examples=300, deadline=None)
@given(text=ODD_TEXTS)
def test_aligned_words_equal_the_aligned_text(aligner, text):
    n_a, n_b, groups, links = aligned_plainly(aligner.pair, text)
    aligner.look_at([text])
    digest = hashlib.sha256(groups.encode()).hexdigest() if n_a else ""
    assert aligner.align(text)[:4] == (n_a, n_b, len(links), digest)


def test_links_are_counted_and_scored_over_all_documents(spark, aligner):
    texts = ["The unbelievable cat sat.", "cats sat  on\nmats, über", None, "", "The unbelievable cat sat.", "a ▁ b", " x "]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, same int")
    aligned = alignment.align_documents(docs, *PAIR)
    links = alignment.count_links(aligned, *PAIR)
    plain = [aligned_plainly(aligner.pair, t or "") for t in texts]
    counts = Counter(link for *_, own in plain for link in own)
    assert {(r.a_id, r.b_id): r.links for r in links.collect()} == counts
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    rows = alignment.score_documents(aligned, links, *PAIR).orderBy("doc_id").collect()
    for row, (n_a, n_b, _, own) in zip(rows, plain, strict=True):
        n_best = sum(counts[link] == best[link[1]] for link in own)
        assert row[1:7] == (n_a, n_b, len(own), len(own), n_best, sum(counts[link] for link in own))
    empty = alignment.align_documents(docs.limit(0), *PAIR)
    assert alignment.score_documents(empty, alignment.count_links(empty, *PAIR), *PAIR).count() == 0


def repaired_plainly(turns: str) -> tuple[int, str]:
    """The cheapest edits out of all with up to two insertions in a place."""
    begins, whole = re.compile(r"s?(ua)*u?$"), re.compile(r"(s?(ua)+)?$")

    def inserted(found):
        for _ in range(2):
            found = found | {(cost + 5, audit + "I", roles + r) for cost, audit, roles in found for r in "ua"}
        return {f for f in found if begins.match(f[2])}

    found = inserted({(0, "", "")})
    for turn in turns:
        after = {(cost + 2, audit + "D", roles) for cost, audit, roles in found}
        if turn != "x":
            extra = 5 if turn.isupper() or turn == "+" else 0
            after |= {(c + extra + 1, a + "R", roles + r) for c, a, roles in found for r in "ua"}
            if turn.lower() in "sua":
                after |= {(c + extra, a + "K", roles + turn.lower()) for c, a, roles in found}
        found = inserted({f for f in after if begins.match(f[2])})
    return min((cost, audit) for cost, audit, roles in found if whole.match(roles))


@pytest.mark.parametrize("modulus", [repair.Audit.MODULUS, 5])
def test_edits_equal_trying_all_even_if_hashes_collide(monkeypatch, modulus):
    monkeypatch.setattr(repair.Audit, "MODULUS", modulus)
    for n, letters in ((0, ""), (1, "suaSUA-+x"), (2, "suaSUA-+x"), (3, "suaUA-x"), (4, "suAx")):
        for turns in itertools.product(letters, repeat=n):
            assert repair.cheapest_edits.__wrapped__("".join(turns)) == repaired_plainly(turns)


def test_conversations_are_repaired(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 3, "user", "Hello."), (1, 3, "user", "Hello."),
        (2, None, None, "Who?"), (2, 5, "assistant", " \n"), (2, 6, "assistant", "cut of"), (2, 9, "assistant", "Yes!"),
        (3, 0, "user", None), (None, 0, "system", "Be kind."), (None, 1, "user", "Why?"),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, number string")
    rows = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(table).collect()}

    def digest(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    # gaps, blank, duplicate, truncated, illegal, cost, audit, hash
    assert rows == {
        1: (1, 0, 1, 0, 1, 4, "KKDD", digest("user:Hi.", "assistant:Hello.")),
        2: (2, 1, 0, 1, 3, 5, "RDDK", digest("user:Who?", "assistant:Yes!")),
        3: (0, 1, 0, 0, 0, 2, "D", digest()),
        None: (0, 0, 0, 0, 0, 2, "RR", digest("user:Be kind.", "assistant:Why?")),
    }
    repaired = repair.repaired_turns(table).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in repaired] == [
        (None, 0, "user", "Be kind."), (None, 1, "assistant", "Why?"),
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (2, 0, "user", "Who?"), (2, 1, "assistant", "Yes!"),
    ]
    assert repair.repair_report(table.limit(0)).count() == repair.repaired_turns(table.limit(0)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.text("uaUAsx-", max_size=90), st.integers(1, 9))
def test_long_conversations_are_given_out_piece_by_piece(turns, at_once):
    kinds = {"u": "user", "a": "assistant", "s": "system", "-": "tool"}

    def run(limit):
        given_out = []
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(repair, "TURNS_AT_ONCE", limit)
            conversation = repair.Conversation(lambda *turn: given_out.append(turn))
            for i, turn in enumerate(turns):
                text = "" if turn == "x" else f"{i}" if turn.isupper() else f"{i}."
                conversation.add(i, kinds.get(turn.lower(), "user"), text)
            return conversation.finish(), "".join(conversation.audit), given_out

    assert run(at_once) == run(10_000)
