"""Test chat template parsing, constant folding and rendering. All messages are synthetic."""

import pytest

from callsight.llm.template_syntax import Constant, Emit, TemplateError
from callsight.llm.templates import ChatTemplate

MESSAGES = [{"role": "user", "content": " hi "}, {"role": "assistant", "content": "yo"}]


def build_message_loop_template(body, prefix="", suffix=""):
    return prefix + "{% for m in messages %}" + body + "{% endfor %}" + suffix


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            build_message_loop_template(
                "{{ '<' + m['content'] | trim | upper + '>' }}"
            ),
            "<HI><YO>",
        ),
        (
            build_message_loop_template(
                "{{ loop.index ~ '/' ~ loop.length }}{{ ',' if not loop.last }}"
            ),
            "1/2,2/2",
        ),
        (
            build_message_loop_template(
                "{% if loop.index0 % 2 %}a{% elif m.role in ['x'] %}b{% else %}c{% endif %}"
            ),
            "ca",
        ),
        (
            build_message_loop_template("{{ loop.first and 'one' or 5 - 2 - 1 }}"),
            "one2",
        ),
        (
            build_message_loop_template(
                " a {#- note -#} b {{- '}}%}\\n' -}} \n", "[", "]"
            ),
            "[ ab}}%}\n ab}}%}\n]",
        ),
        (
            build_message_loop_template(
                "{%if loop.first%}{%set x = 2%}{%endif%}{{x}}",
                "{% set x = 1 %}",
                "{{x}}",
            ),
            "211",
        ),
    ],
)
def test_renders_expected_text(source, expected):
    assert ChatTemplate(source).render(MESSAGES).text == expected


def test_folds_constant_expressions():
    source = build_message_loop_template(
        "a{{ bos | upper + '!' }}{% if 1 + 1 > 2 %}{{ m.role }}{% else %}z{% endif %}"
    )
    assert ChatTemplate(source, {"bos": "s"}).tree.turn == (Emit(Constant("aS!z")),)


def test_marks_generation_spans_and_per_message_render_matches_full_render():
    body = "{{ m.role }}:{% generation %}{{ m.content }}{% endgeneration %}"
    template = ChatTemplate(build_message_loop_template(body, "<s>", "</s>"))
    rendered = template.render(MESSAGES)
    assert [rendered.text[start:stop] for start, stop in rendered.spans] == [
        " hi ",
        "yo",
    ]
    assert (
        "".join(template.render([m], n, 2).text for n, m in enumerate(MESSAGES))
        == rendered.text
    )


@pytest.mark.parametrize(
    "source",
    [
        "no loop",
        build_message_loop_template("{{ m.__class__ }}"),
        build_message_loop_template("{{ m.content.strip() }}"),
        build_message_loop_template("{{ open }}"),
        build_message_loop_template("{{ m.content | eval }}"),
        build_message_loop_template("{{ 'a' * 9999999999 }}"),
        build_message_loop_template("{{ '%9999999999d' % 1 }}"),
        build_message_loop_template("{% import 'os' %}"),
        build_message_loop_template(build_message_loop_template("")),
        build_message_loop_template("{% if true %}"),
        build_message_loop_template("{{ 'open }}"),
    ],
)
def test_rejects_malformed_and_unsafe_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)
