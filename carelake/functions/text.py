"""String normalization for comparing names and addresses."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate


def plain(text: Column | str) -> Column:
    """Uppercase ASCII letters and remove spaces, periods and commas, leaving the rest unchanged."""
    return translate(text, string.ascii_lowercase + " .,", string.ascii_uppercase)
