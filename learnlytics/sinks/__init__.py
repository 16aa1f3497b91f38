"""Publishing report tables with name-driven column types."""

from learnlytics.sinks.publish import (
    TYPE_RULES,
    JdbcTarget,
    PublishTypeError,
    conform_by_name,
    publish,
    published_types,
    read_published,
    table_exists,
    target_path,
)

__all__ = [
    "TYPE_RULES", "JdbcTarget", "PublishTypeError", "conform_by_name", "publish",
    "published_types", "read_published", "table_exists", "target_path",
]
