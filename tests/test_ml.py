import numpy as np
import pytest
from ridelake.sources import tables as T


def r2(y, p):
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_one_feature_fit_matches_closed_form(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0 + (0.1 if x % 2 else -0.1)) for x in range(20)], "x double, y double")
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    lr = LinearRegression(featuresCol="v", labelCol="y").fit(VectorAssembler(inputCols=["x"], outputCol="v").transform(df))
    xs = np.arange(20.0)
    ys = np.array([r["y"] for r in df.collect()])
    slope, intercept = np.polyfit(xs, ys, 1)
    assert lr.coefficients[0] == pytest.approx(slope, abs=1e-9) and lr.intercept == pytest.approx(intercept, abs=1e-9)
