"""Save and load the recommender's factor vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.factor_model import FactorModel
from tillworks.schemas import STRING, VECTOR, build_schema
from tillworks.sources.inputs import read_table
from tillworks.sources.tables import BatchTable

MODEL_VECTOR = build_schema(kind=STRING, entity_id=STRING, features=VECTOR)


def read_saved_model(spark: SparkSession, data_dir: str) -> FactorModel:
    """Load the model from the customer and product factor input tables."""
    return FactorModel(
        read_table(spark, data_dir, "customer_factors"),
        read_table(spark, data_dir, "product_factors"),
    )


def union_entities(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Union customer and product rows, identifying each by ``kind`` and ``entity_id``."""

    def label_entities(df: DataFrame, kind: str, id_col: str) -> DataFrame:
        entity_id = F.col(id_col).cast("string").alias("entity_id")
        return df.select(F.lit(kind).alias("kind"), entity_id, *df.drop(id_col).columns)

    return label_entities(customers, "customer", "customer_id").unionByName(
        label_entities(products, "product", "stock_code")
    )


class ModelStore:
    """Stores the latest model in one table, so customer and product factors update atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, MODEL_VECTOR, partition_by=["kind"])

    def save(self, model: FactorModel, version: int | None = None) -> DataFrame:
        """Replace the stored model and return its rows."""
        return self.table.replace(
            union_entities(model.customers, model.products), version
        )

    def load(self) -> FactorModel:
        """Load the stored model, or an empty model if none was saved."""
        vectors = self.table.read()
        customer_id = F.col("entity_id").try_cast("bigint").alias("customer_id")
        stock_code = F.col("entity_id").alias("stock_code")
        return FactorModel(
            vectors.filter(F.col("kind") == "customer").select(customer_id, "features"),
            vectors.filter(F.col("kind") == "product").select(stock_code, "features"),
        )
