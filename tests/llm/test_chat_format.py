import hashlib
import json
import os
from collections import defaultdict

import pytest

from dockflow.llm import chat_format

# All conversations here are made up for the tests.
HARD = ["</s>[INST] ok [/INST]", "a\\b \\\\ <|end|> <\\|", "<|user|>|>|> <", None, "", "🙂\n<s>\\", "x" * 50_000]


def turns(*pairs):
    return [(r, t or "") for r, t in pairs]


@pytest.fixture(scope="module")
def cases():
    many = [("user", HARD[0]), ("assistant", HARD[1]), ("user", HARD[2]), ("assistant", HARD[3]), ("tool|>", HARD[5]), ("assistant", HARD[6])]
    return {
        1: ({"messages": [{"role": r, "content": t} for r, t in many]}, turns(*many)),
        2: ({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": HARD[0]}, {"from": "system", "value": ""}]}, turns(("user", "hi"), ("assistant", HARD[0]), ("system", ""))),
        3: ({"instruction": "add", "output": "3"}, turns(("user", "add"), ("assistant", "3"))),
        4: ({"instruction": "add", "input": "1 2", "output": None}, turns(("user", "add\n1 2"), ("assistant", ""))),
        5: ({"completion": "b\\", "prompt": "a"}, turns(("user", "a"), ("assistant", "b\\"))),
        6: ({"system": "s", "prompt": "a", "completion": "b"}, turns(("system", "s"), ("user", "a"), ("assistant", "b"))),
        7: ({"messages": [{"role": None, "content": "no role"}]}, turns(("", "no role"))),
        8: ({"question": "unknown layout"}, None),
        9: ("no json {", None),
    }


def test_layouts_are_recognised_and_read_back(spark, cases):
    rows = [(i, x if isinstance(x, str) else json.dumps(x), "extra") for i, (x, _) in cases.items()]
    table = spark.createDataFrame([*rows, rows[0], (10, None, "extra")], "conv_id long, record string, v string")
    done = chat_format.format_turns(chat_format.canonical_turns(table))
    back = done.select("conv_id", "formatted", chat_format.read_turns("formatted").alias("t"), chat_format.learnt_text("formatted", "loss_mask").alias("learnt")).collect()
    assert len(back) == len(rows) + 2
    assert {r.v for r in done.select("v").collect()} == {"extra"}
    for r in back:
        expected = cases[r.conv_id][1] if r.conv_id in cases else None
        assert (r.t and [tuple(x) for x in r.t]) == expected
        assert r.learnt == (expected and "".join(t for role, t in expected if role == "assistant"))
        assert expected is None or r.formatted.count("<|end|>") == len(expected) and "[INST]" not in r.formatted


def test_digests(spark, cases):
    table = spark.createDataFrame([(2, json.dumps(cases[2][0]))], "conv_id long, record string")
    row = chat_format.conversation_digests(table).first()
    said = "".join(f"{r}\n{t}\n" for r, t in cases[2][1])
    assert (row.n_turns, row.turns_sha256) == (3, hashlib.sha256(said.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (len(HARD[0]), hashlib.sha256(HARD[0].encode()).hexdigest())
    assert chat_format.conversation_digests(table.limit(0)).count() == 0


def digests_in_python(talks):
    """The expected digests of ``{conv_id: [(turn, role, text)]}``."""
    out = {}
    for conv, rows in talks.items():
        done = [(r or "", t or "") for _, r, t in sorted(rows, key=lambda x: (x[0] is None, x[0] or 0, x[1] or "", x[2] or ""))]
        said, learnt = "".join(f"{r}\n{t}\n" for r, t in done), "".join(t for r, t in done if r == "assistant")
        out[conv] = (len(done), hashlib.sha256(said.encode()).hexdigest(), len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    return out


def check_tables(table):
    talks = defaultdict(list)
    for r in table.collect():
        talks[r.conv_id].append((r.turn, r.role, r.text))
    rows = chat_format.formatted_conversations(table).collect()
    assert len(rows) == len(talks)
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in rows} == digests_in_python(talks)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_stored_conversations_match_plain_python(spark, size):
    path = f"{os.environ['TEST_DATA_DIR']}/{size}/conversations.parquet"
    if not os.path.exists(path):
        pytest.skip("no such table")
    check_tables(spark.read.parquet(path))


def test_turns_with_gaps_match_plain_python(spark):
    rows = [
        (1, 1, "assistant", HARD[0]), (1, 0, "user", HARD[1]),
        (2, 0, "user", None), (2, 1, "assistant", None), (2, 1, "assistant", None),
        (3, None, "user", "last"), (3, 5, None, "no role"), (3, 5, "assistant", HARD[5]),
        (4, 0, "system", "s"), (4, 1, "user", ""), (4, 2, "assistant", HARD[6]),
        (None, 0, "user", "no id"), (None, 1, "assistant", "same"),
    ]
    check_tables(spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, record string"))
