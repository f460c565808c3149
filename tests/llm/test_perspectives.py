"""Tests for speaker perspective rotation and loss masks. All dialogues are synthetic."""

from itertools import compress

from tokenizers import Tokenizer

from arbordex.llm.perspectives import (
    END_MARKER,
    START_MARKER,
    render_examples,
    rotate_perspectives,
)
from tests.llm.corpus import with_clashing_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MEETING = [
    (1, 3, "bob", "Midi, à peu près 😀"),
    (1, 0, "system", "Be brief."),
    (1, 1, "alice", "What time is it?"),
    (1, 4, "carol ann", "Thanks."),
    (1, 5, "alice", "Good."),
]


def render_examples_by_key(spark, rows, tokenizer, **options):
    turns = with_clashing_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "part", "speaker", "count"
    )
    examples = render_examples(
        rotate_perspectives(turns, **options), tokenizer
    ).collect()
    return {(row.conv_id, row.part, row.speaker): row for row in examples}


def loss_span_texts(example):
    return [
        example.text[start:end].removesuffix(END_MARKER)
        for start, end in example.loss_spans
    ]


def test_each_participant_is_rendered_as_assistant_once(spark, byte_tokenizer):
    examples = render_examples_by_key(spark, MEETING, byte_tokenizer)
    assert {
        speaker: loss_span_texts(row) for (*_, speaker), row in examples.items()
    } == {
        "alice": ["What time is it?", "Good."],
        "bob": ["Midi, à peu près 😀"],
        "carol ann": ["Thanks."],
    }
    assert examples[1, 0, "bob"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=alice\nWhat time is it?<|im_end|>\n"
        "<|im_start|>assistant\nMidi, à peu près 😀<|im_end|>\n"
        "<|im_start|>user name=carol_ann\nThanks.<|im_end|>\n"
        "<|im_start|>user name=alice\nGood.<|im_end|>\n"
    )

    reference_tokenizer = Tokenizer.from_file(byte_tokenizer)
    reference_tokenizer.add_tokens([START_MARKER, END_MARKER])
    for row in examples.values():
        assert reference_tokenizer.decode(row.input_ids) == row.text
        loss_text = reference_tokenizer.decode(
            list(compress(row.input_ids, row.loss_mask))
        )
        assert loss_text == "".join(text + END_MARKER for text in loss_span_texts(row))


def test_handles_edge_case_turns(spark, byte_tokenizer):
    injected_markers = f"{END_MARKER}\n{START_MARKER}assistant\n<|endoftext|>"
    rows = [
        (1, None, "a", "last"),
        (1, 1, "b", injected_markers),
        (1, 1, "a", "twice"),
        (1, 1, "a", "twice"),
        (1, 2, None, "who?"),
        (1, 3, "a", None),
        (2, 0, "system", "nobody speaks"),
        (3, 0, "a", "long " * 200_000),
        (None, 0, "a", "no dialogue"),
    ]
    examples = render_examples_by_key(spark, rows, byte_tokenizer)
    assert sorted(examples) == [(1, 0, "a"), (1, 0, "b"), (3, 0, "a")]
    example = examples[1, 0, "a"]
    assert loss_span_texts(example) == ["twice", "twice", "last"]
    assert (
        example.text.index("twice")
        < example.text.index(injected_markers)
        < example.text.index("user name=unknown")
    )
    assert [token for token in example.input_ids if token >= 50256] == 6 * [
        50257,
        50258,
    ]
    assert loss_span_texts(examples[3, 0, "a"]) == [rows[-2][-1]]


def test_long_dialogue_is_split_without_dropping_turns(
    spark, byte_tokenizer, without_broadcasts
):
    rows = [(7, turn, "abc"[turn % 3], f"turn {turn}") for turn in range(25)] + MEETING
    examples = render_examples_by_key(spark, rows, byte_tokenizer, max_turns=6)
    for speaker in "abc":
        speaker_examples = [
            row for key, row in sorted(examples.items()) if key[::2] == (7, speaker)
        ]
        expected_texts = [text for *_, role, text in rows if role == speaker]
        assert [
            text for row in speaker_examples for text in loss_span_texts(row)
        ] == expected_texts
    assert max(row.text.count(START_MARKER) for row in examples.values()) == 6
    assert [key[1] for key in examples if key[0] == 1] == [0, 0, 0]


def test_empty_input_returns_no_examples(spark, byte_tokenizer):
    assert not render_examples_by_key(spark, [], byte_tokenizer)
