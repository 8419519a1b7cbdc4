"""Writes conversations as training text, from a template that says how turns look, which are learnt and in what order they may come.

Texts may hold the template's own control strings. These are escaped, so that a text can
neither end its turn nor open another, and :func:`read_turns` gets every turn back as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A turn is written as ``opening``, role, line break, text, ``closing``.

    ``opening`` and ``closing`` begin with ``<|``, which escaping keeps out of roles and texts.
    ``order`` is a finite-state machine over roles: for each state, the roles that may come
    next and the state each leads to. It begins in ``start`` and may end in ``ends``.
    """

    opening: str
    closing: str
    learnt: tuple[str, ...]
    order: dict[str, dict[str, str]]
    ends: tuple[str, ...]
    start: str = "start"


CHAT_MARKUP = Template(
    opening="<|im_start|>",
    closing="<|im_end|>\n",
    learnt=("assistant",),
    order={
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    ends=("answered",),
)


def escape(text: Column) -> Column:
    r"""Puts one more backslash into each ``<|``, ``<\|``, ``<\\|`` and so on, so that no ``<|`` is left, and no ``<n|`` either."""
    return F.regexp_replace(text, r"<([\\n]*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\([\\n]*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    """A role is one line: its line breaks become ``<n|``, which :func:`escape` leaves in no text."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<n|"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<n|"), F.lit("\n")))


def _in_order(turns: Column, template: Template) -> Column:
    """Runs the state machine over the turns: how many it accepts (``n``), and its last state, empty once a turn is refused."""
    steps = F.create_map(*(F.lit(x) for state, roles in template.order.items() for role, to in roles.items() for x in (f"{state}\n{role}", to)))

    def step(reached: Column, turn: Column) -> Column:
        state = F.coalesce(F.try_element_at(steps, F.concat(reached["state"], F.lit("\n"), turn["role"])), F.lit(""))
        return F.struct(state.alias("state"), (reached["n"] + (state != "").cast("int")).alias("n"))

    return F.aggregate(turns, F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("n")), step)


def _segments(turns: Column, template: Template) -> Column:
    def segment(text: Column, learnt: Column) -> Column:
        return F.struct(text.alias("text"), learnt.alias("learnt"))

    def written(turn: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(template.opening), _escape_role(turn["role"]), F.lit("\n")), F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.learnt)),
            segment(F.lit(template.closing), F.lit(False)),
        )

    return F.flatten(F.transform(turns, written))


def format_conversations(turns: DataFrame, template: Template = CHAT_MARKUP, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (``turn``, ``role`` and ``text``; other columns are ignored).

    ``segments`` holds the written text in order, each piece with the flag ``learnt``: whether
    the loss counts it. ``n_in_order`` is the number of turns before the first that the
    template's order refuses, and ``valid`` tells whether none is refused and the
    conversation may end where it does. Refused turns are written all the same.

    Turns follow their number, null first; turns of one number follow role and text. Repeated
    rows are turns of their own. A null role or text is written as an empty one, and rows
    without a conversation form one together.
    """
    row = F.struct("turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    gathered = turns.groupBy(conversation).agg(F.array_sort(F.collect_list(row)).alias("turns"))
    judged = gathered.select(conversation, "turns", _in_order(F.col("turns"), template).alias("reached"))
    return judged.select(
        conversation,
        _segments(F.col("turns"), template).alias("segments"),
        F.col("reached.n").alias("n_in_order"),
        F.col("reached.state").isin(*template.ends).alias("valid"),
    )


def formatted_text(segments: Column) -> Column:
    """The whole conversation as one text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """All text that the loss counts, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learnt"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column, template: Template = CHAT_MARKUP) -> Column:
    """The turns (``role``, ``text``) that a formatted text was written from."""
    pieces = F.split(formatted, rf"\Q{template.closing}\E")

    def turn(piece: Column) -> Column:
        role = F.substring_index(F.substr(piece, F.lit(len(template.opening) + 1)), "\n", 1)
        text = F.substr(piece, F.length(role) + F.lit(len(template.opening) + 2))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)
