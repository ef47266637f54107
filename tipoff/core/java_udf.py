"""Java UDFs compiled from source at runtime, for inner loops that do not vectorize well."""

import io
import threading
from collections.abc import Iterable
from importlib.resources import files
from zipfile import ZipFile, ZipInfo

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_REGISTRATION_LOCK = threading.RLock()


def _sql_name(class_name: str) -> str:
    return class_name.replace(".", "_").lower()


def _compiled(spark: SparkSession, class_name: str) -> JavaObject:
    """Compile and load the class `package.Name` from that package's `Name.java`.

    Uses Janino, which is bundled with Spark, so no JDK or build step is needed.
    Spark distributes the compiled classes to the executors.
    """
    package, _, simple_name = class_name.rpartition(".")
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    jar_buffer = io.BytesIO()
    compiler.cook(files(package).joinpath(f"{simple_name}.java").read_text("utf-8"))
    with ZipFile(jar_buffer, "w") as jar:
        for binary_name, bytecode in sorted(compiler.getBytecodes().items()):
            jar.writestr(ZipInfo(f"{binary_name.replace('.', '/')}.class"), bytecode)
    with _REGISTRATION_LOCK:
        spark._jsparkSession.addArtifact(
            jar_buffer.getvalue(), f"{_sql_name(class_name)}.jar"
        )
    return compiler.getClassLoader().loadClass(class_name)


def java_udf(spark: SparkSession, class_name: str, return_type: str) -> str:
    """Register `package.Name` from that package's `Name.java` as a UDF and return its SQL name."""
    function_name = _sql_name(class_name)
    with _REGISTRATION_LOCK:
        if not spark.catalog.functionExists(function_name):
            # `registerJavaFunction` requires generic signatures, which Janino does not emit.
            udf = _compiled(spark, class_name).newInstance()
            data_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
                return_type
            )
            spark._jsparkSession.udf().register(function_name, udf, data_type)
    return function_name


def java_broadcast(spark: SparkSession, values: Iterable[bytes]) -> JavaObject:
    """Broadcast `values` as a Java list of byte arrays."""
    java_list = spark._jvm.java.util.ArrayList()
    for value in values:
        java_list.add(value)
    return spark.sparkContext._jsc.broadcast(java_list)


def map_in_java(
    df: DataFrame, class_name: str, schema: StructType, *constructor_args: JavaObject
) -> DataFrame:
    """Map each partition to rows of `schema` using a Java `MapPartitionsFunction`."""
    spark = df.sparkSession
    java = spark._jvm.java
    sql = spark._jvm.org.apache.spark.sql
    java_args = spark.sparkContext._gateway.new_array(
        java.lang.Object, len(constructor_args)
    )
    for i, arg in enumerate(constructor_args):
        java_args[i] = arg
    map_function = (
        _compiled(spark, class_name).getConstructors()[0].newInstance(java_args)
    )
    encoder = sql.Encoders.row(sql.types.DataType.fromJson(schema.json()))
    return DataFrame(df._jdf.mapPartitions(map_function, encoder), spark)
