"""Text cleaning."""

from pyspark.sql import Column
from pyspark.sql.functions import java_method, lit, lower, trim, when


def unicode_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC using Spark's bundled ICU, as there is no built-in function."""
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(text.isNotNull(), normalized)


def normalize_label(text: Column) -> Column:
    """Normalize a label to Unicode NFC, then lowercase and trim it."""
    return trim(lower(unicode_nfc(text)))
