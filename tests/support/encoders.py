"""A spy encoder that records its inputs for test assertions."""

from pyspark.sql import DataFrame

from holdfast.operators.encoders import TextEncoder


class RecordingEncoder:
    """Records input texts and delegates encoding to the wrapped encoder."""

    def __init__(self, inner: TextEncoder):
        self.inner = inner
        self.texts: list[str] = []

    def encode(self, df: DataFrame, text_col: str) -> DataFrame:
        self.texts += [text for (text,) in df.select(text_col).collect()]
        return self.inner.encode(df, text_col)
