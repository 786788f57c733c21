"""Format conversations as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsight.functions.values import integer_divide
from callsight.llm.batches import split_by_size
from callsight.llm.corpus import text_or_empty
from callsight.llm.templates import ChatTemplate, RenderedText
from callsight.operators.groups import GroupOps, apply_per_group

TURNS_PER_PART = 256
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML_TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start + message.role + '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ turn_end + '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start + 'assistant\n' }}{% endif -%}
"""

_ESCAPE = "\N{SYMBOL FOR ESCAPE}"
_UNESCAPE_MAP = {_ESCAPE: _ESCAPE, "n": "\n", "-": ""}
_SLICE_BYTES = 4 * 2**20
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))


class Escaper:
    """Escapes control strings in messages to prevent turn injection.

    With ``<ESC>`` denoting U+241B, ``<ESC>-`` is inserted after the first character of each control
    string and unescapes to the empty string. ``<ESC><ESC>`` encodes a literal ``<ESC>``, and
    ``<ESC>n`` encodes a newline in a role. All other text is unchanged.
    """

    def __init__(self, control_strings: Sequence[str]):
        for control in control_strings:
            if len(control) < 2 or _ESCAPE in control or control[0] in _UNESCAPE_MAP:
                raise ValueError(f"{control!r} cannot be escaped")
        patterns = [
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in control_strings
        ]
        self._control_start = re.compile("|".join(patterns) or "(?!)")

    def text(self, text: str) -> str:
        return self._control_start.sub(
            rf"\g<0>{_ESCAPE}-", text.replace(_ESCAPE, 2 * _ESCAPE)
        )

    def role(self, role: str) -> str:
        return self.text(role).replace("\n", f"{_ESCAPE}n")


def unescape(escaped: str) -> str:
    """Restore the original text or role from ``Escaper`` output."""
    return re.sub(f"{_ESCAPE}(.)", lambda match: _UNESCAPE_MAP[match[1]], escaped)


def build_chatml_format(
    add_generation_prompt: bool = False,
) -> tuple[ChatTemplate, Escaper]:
    """Build the ChatML template (``<|im_start|>`` and ``<|im_end|>`` markers) and its escaper."""
    markers = {"turn_start": TURN_START, "turn_end": TURN_END}
    constants = markers | {"add_generation_prompt": add_generation_prompt}
    template = ChatTemplate(CHATML_TEMPLATE, constants)
    return template, Escaper([TURN_START, TURN_END, "<|endoftext|>"])


def parse_chatml_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each complete turn rendered with ``build_chatml_format``."""
    for turn in formatted.split(f"{TURN_END}\n")[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition("\n")
        yield unescape(role), unescape(text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    escaper: Escaper,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations to ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The last two are escaped and passed
    to the template as ``role`` and ``content``. Each conversation produces one row per
    ``turns_per_part`` turns, so even a heavily skewed conversation is sorted and rendered across
    many tasks. Concatenating the parts in order gives the same text for any part size. Span offsets
    (``start``, exclusive ``stop``) are in code points, relative to the part.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turn numbers
    sort last, ties are broken by role and text, and duplicate rows are kept as separate turns. Null
    ids are grouped into one conversation. Empty input returns an empty result.
    """

    def group_into_parts(df: DataFrame, group_ops: GroupOps) -> DataFrame:
        indexed = group_ops.running_total(
            df, ["unnumbered", "turn", "role", "text"], F.lit(1)
        )
        return indexed.groupBy(
            "conv_id", integer_divide(F.col("before"), turns_per_part).alias("part")
        ).agg(
            F.max("total").alias("total"),
            F.sort_array(F.collect_list(F.struct("before", "role", "text"))).alias(
                "messages"
            ),
            F.sum(F.octet_length("text") + 100).alias("weight"),
        )

    def render_part(total_turns: int, messages: list[dict]) -> RenderedText:
        escaped_messages = [
            {
                "role": escaper.role(message["role"]),
                "content": escaper.text(message["text"]),
            }
            for message in messages
        ]
        return template.render(escaped_messages, messages[0]["before"], total_turns)

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_by_size(batch["weight"].to_numpy(), _SLICE_BYTES):
                parts = batch[start:end]
                turn_counts = parts["total"].to_pylist()
                rendered = list(
                    map(render_part, turn_counts, parts["messages"].to_pylist())
                )
                yield pa.record_batch(
                    {
                        "conv_id": parts["conv_id"],
                        "part": parts["part"],
                        "n_parts": [
                            -(-count // turns_per_part) for count in turn_counts
                        ],
                        "text": [part.text for part in rendered],
                        "loss_spans": pa.array(
                            [part.spans for part in rendered], _SPANS_TYPE
                        ),
                    }
                )

    normalized_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    spans_ddl = "loss_spans array<struct<start long, stop long>>"
    return apply_per_group(normalized_turns, "conv_id", group_into_parts).mapInArrow(
        render_partition,
        f"conv_id long, part long, n_parts long, text string, {spans_ddl}",
    )
