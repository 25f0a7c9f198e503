"""Typed content parts of a chat message, and visitors that map a part to a Column expression."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.llm.words import null_to_empty

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = ("image", "audio", "document")


def make_content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of `part_type`, with omitted `PART_FIELDS` set to null."""
    values = (
        {name: F.lit(None) for name in PART_FIELDS}
        | {"type": F.lit(part_type)}
        | fields
    )
    return F.struct(
        *[value.cast(PART_FIELDS[name]).alias(name) for name, value in values.items()]
    )


class PartVisitor(ABC):
    """A visitor with one method per part type. Methods run once, when the query plan is built."""

    def visit(self, part: Column) -> Column:
        """Build a CASE expression on the part type, treating null or unknown types as text."""
        return (
            F.when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """Return the expression for a text part (`text`)."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """Return the expression for an image part (`uri`, `width`, `height`)."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """Return the expression for an audio part (`uri`, duration in `seconds`)."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """Return the expression for a document part (`uri`, number of `pages`)."""


@dataclass(frozen=True)
class TokenCounter(PartVisitor):
    """Counts the tokens a part expands to. Text tokens are estimated from the UTF-8 byte length.

    An attachment whose size is unknown counts as one patch, one second or one page.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit_text(self, part: Column) -> Column:
        return F.ceil(
            F.octet_length(null_to_empty(part["text"])) / self.bytes_per_token
        )

    def visit_image(self, part: Column) -> Column:
        patches_per_row = F.ceil(_size(part["width"]) / self.patch_pixels)
        return patches_per_row * F.ceil(_size(part["height"]) / self.patch_pixels)

    def visit_audio(self, part: Column) -> Column:
        return F.ceil(_size(part["seconds"]) * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        return _size(part["pages"]).cast("long") * self.tokens_per_page


def _size(value: Column) -> Column:
    return F.when((value > 0) & (value < float("inf")), value).otherwise(1)
