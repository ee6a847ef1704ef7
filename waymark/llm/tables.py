"""Table definitions for the text datasets in a data directory."""

from waymark.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "the corpus export",
)
PAGES = Table("pages", "page_id bigint, url string, html string", "the crawler")
CONVERSATIONS = Table(
    "conversations",
    "conv_id bigint, turn bigint, role string, text string",
    "the chat log export",
)
