"""Format conversations for training, with a loss mask and a list of attachments."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.chat_parts import ATTACHMENT_TYPES, PartVisitor, TokenCounter
from wattledger.llm.words import null_to_empty

# A turn's four delimiters and its role count as one token each.
_TOKENS_PER_TURN = 5


@dataclass(frozen=True)
class ChatTemplate(PartVisitor):
    """Renders a turn as `<s>[INST]role[/INST]content</s>`, and an attachment as a placeholder.

    Special tokens in the text are escaped by inserting `escape_mark` after their first character,
    and a literal `escape_mark` is doubled. A partial special token at the end of the text is also
    escaped, because the next part could complete it. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    escape_mark: str = "␛"

    def visit_text(self, part: Column) -> Column:
        return self.escape(null_to_empty(part["text"]))

    def visit_image(self, part: Column) -> Column:
        return F.lit(self.image)

    def visit_audio(self, part: Column) -> Column:
        return F.lit(self.audio)

    def visit_document(self, part: Column) -> Column:
        return F.lit(self.document)

    def opening(self, role: Column) -> Column:
        """Render the turn header that precedes the content."""
        prefix = F.lit(self.turn_start + self.role_start)
        return F.concat(prefix, self.escape(role), F.lit(self.role_end))

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in `text`."""
        patterns = [re.escape(self.escape_mark)]
        for token in set(vars(self).values()) - {self.escape_mark}:
            partial_patterns = [
                re.escape(token[1:end]) + r"\z" for end in range(1, len(token))
            ]
            lookahead = "|".join([re.escape(token[1:]), *partial_patterns])
            patterns.append(f"{re.escape(token[0])}(?={lookahead})")
        return F.regexp_replace(
            text, "|".join(sorted(patterns)), rf"$0\{self.escape_mark}"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`. Also works on a concatenation of escaped strings."""
        mark_pattern = re.escape(self.escape_mark)
        return F.regexp_replace(text, f"{mark_pattern}({mark_pattern}?)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text into the `role` and `text` of each turn, keeping placeholders."""
        role_position = len(self.turn_start + self.role_start) + 1

        def parse_turn(turn: Column) -> Column:
            role = F.substr(
                F.substring_index(turn, self.role_end, 1), F.lit(role_position)
            )
            text = F.substr(turn, F.instr(turn, self.role_end) + len(self.role_end))
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by `spans`, concatenated and unescaped."""
        texts = F.transform(
            spans, lambda s: F.substr(formatted, s["start"] + 1, s["length"])
        )
        return self.unescape(F.concat_ws("", texts))


def format_conversations(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    token_counter: PartVisitor = TokenCounter(),
    *,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_segment: int = 1024,
) -> DataFrame:
    """Flatten `messages_df` (`conv_id`, `turn`, `role`, `parts`) into one text per conversation.

    Returns `conv_id`, `segment`, `text`, `loss_spans` (`start` and `length` in code points) over
    the text parts of the `loss_roles`, `attachments` (`type`, `uri`, `start`, `tokens`) in
    placeholder order, and `n_tokens` with attachments expanded. Other input columns are ignored.

    To bound row size, a new `segment` starts every `turns_per_segment` turn numbers; concatenating
    the segments gives the full conversation. Null turns come last, in a null segment. Ties on turn
    number are broken by role and content, and duplicate rows are kept as separate turns. Null
    roles, parts and texts are treated as empty, and null ids are grouped into one conversation.
    """
    group_keys = ["conv_id", "segment"]
    segment_window = Window.partitionBy(group_keys)
    turns_df = messages_df.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_segment).alias("segment"),
        "turn",
        null_to_empty("role").alias("role"),
        "parts",
    ).withColumn(
        "number", F.row_number().over(segment_window.orderBy("turn", "role", "parts"))
    )

    part = F.col("part")
    part_index = F.zeroifnull("place")
    is_last_part = part_index + 1 >= F.zeroifnull(F.array_size("parts"))
    parts_df = turns_df.select(
        "*", F.posexplode_outer("parts").alias("place", "part")
    ).select(
        *group_keys,
        "number",
        "place",
        F.when(part_index == 0, template.opening(F.col("role")))
        .otherwise("")
        .alias("head"),
        template.visit(part).alias("body"),
        F.when(is_last_part, template.turn_end).otherwise("").alias("tail"),
        token_counter.visit(part).alias("tokens"),
        F.when(part["type"].isin(*ATTACHMENT_TYPES), part["type"]).alias("type"),
        part["uri"].alias("uri"),
        F.col("role").isin(*loss_roles).alias("learned"),
    )

    body_tail_length = F.length("body") + F.length("tail")
    end = F.sum(F.length("head") + body_tail_length).over(
        segment_window.orderBy("number", "place")
    )
    body_start = (end - body_tail_length).cast("int")
    parts_df = parts_df.withColumns({"start": body_start, "length": F.length("body")})

    def collect_ordered(condition: Column, value: Column) -> Column:
        entry = F.when(condition, F.struct("number", "place", value.alias("value")))
        return F.sort_array(F.collect_list(entry))["value"]

    is_loss_span = F.col("learned") & F.isnull("type") & (F.col("length") > 0)
    attachment = F.struct("type", "uri", "start", "tokens")
    return parts_df.groupBy(group_keys).agg(
        F.concat_ws(
            "", collect_ordered(F.lit(True), F.concat("head", "body", "tail"))
        ).alias("text"),
        collect_ordered(is_loss_span, F.struct("start", "length")).alias("loss_spans"),
        collect_ordered(F.isnotnull("type"), attachment).alias("attachments"),
        (F.sum("tokens") + _TOKENS_PER_TURN * F.max("number")).alias("n_tokens"),
    )
