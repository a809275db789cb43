"""Fleet model: normalise a flat vehicle export into related tables.

The export repeats a car on each of its service visits and a policy on each
service under it.  The jobs split it into six lookup tables (maker group,
brand, model, colour, insurer, currency), cars, policies and services, check
the keys, and report across them.  Every table is derived with grouping and
joins on its natural key; generated ids come from one global numbering job,
never from a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabkit.operators.rows import global_row_number, keep_first
from tabkit.sources.keyed import create_keyed, merge_keyed
from tabkit.sources.tables import read_table, replace_table

CAR_ATTRIBUTES = ["fecha_compra", "kms_totales", "color", "modelo", "marca", "grupo"]
POLICY_ATTRIBUTES = ["matricula", "aseguradora", "fecha_alta_seguro"]
FLAT_DIMENSIONS = ["grupo", "color", "aseguradora", "moneda"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fleet_raw")


def dimensions(raw: DataFrame) -> DataFrame:
    """All lookup-table members with a BIGINT id unique within each dimension.

    Brands are (marca, grupo) pairs and models (modelo, marca, grupo)
    triples, so one model name under two brands gives two members.
    """
    null_s = F.lit(None).cast("string")
    parts = [
        raw.where(F.col(c).isNotNull()).select(
            F.lit(c).alias("dimension"), F.col(c).alias("name"), null_s.alias("parent"), null_s.alias("grandparent")
        )
        for c in FLAT_DIMENSIONS
    ]
    parts.append(
        raw.where(F.col("marca").isNotNull() & F.col("grupo").isNotNull()).select(
            F.lit("marca").alias("dimension"), F.col("marca").alias("name"), F.col("grupo").alias("parent"),
            null_s.alias("grandparent"),
        )
    )
    parts.append(
        raw.where(F.col("modelo").isNotNull() & F.col("marca").isNotNull() & F.col("grupo").isNotNull()).select(
            F.lit("modelo").alias("dimension"), F.col("modelo").alias("name"), F.col("marca").alias("parent"),
            F.col("grupo").alias("grandparent"),
        )
    )
    members = parts[0]
    for p in parts[1:]:
        members = members.unionByName(p)
    members = members.distinct()
    numbered = global_row_number(members, ["dimension", "name", "parent", "grandparent"], name="id")
    return numbered.select("dimension", "id", "name", "parent", "grandparent")


def cars(raw: DataFrame) -> DataFrame:
    """One row per plate; attributes are the largest non-null value among its rows."""
    complete = F.when(
        F.col("modelo").isNotNull() & F.col("marca").isNotNull() & F.col("grupo").isNotNull(),
        F.struct("modelo", "marca", "grupo"),
    )
    per_car = raw.where(F.col("matricula").isNotNull()).groupBy("matricula").agg(
        F.max("fecha_compra").alias("fecha_compra"),
        F.max("kms_totales").alias("n_km_total"),
        F.max("color").alias("color"),
        F.max(complete).alias("__model"),
    )
    return per_car.select(
        "matricula",
        "fecha_compra",
        "n_km_total",
        "color",
        F.col("__model.modelo").alias("modelo"),
        F.col("__model.marca").alias("marca"),
        F.col("__model.grupo").alias("grupo"),
    )


def policies(raw: DataFrame) -> DataFrame:
    """One row per policy number; attributes are the largest non-null value among its rows."""
    return raw.where(F.col("n_poliza").isNotNull()).groupBy("n_poliza").agg(
        F.max("matricula").alias("matricula"),
        F.max("aseguradora").alias("aseguradora"),
        F.max("fecha_alta_seguro").alias("fecha_alta"),
    )


def services(raw: DataFrame) -> DataFrame:
    """One row per distinct service of a known plate; the cost widened to double."""
    return (
        raw.where(F.col("matricula").isNotNull())
        .select(
            "matricula",
            "fecha_revision",
            F.col("kms_revision").alias("km_revision"),
            F.col("importe_revision").cast("double").alias("importe"),
            "moneda",
        )
        .distinct()
    )


def fleet_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup-table members of the fleet model with generated ids."""
    return dimensions(_raw(spark, folder))


DIMENSIONS_SQL = """
SELECT DISTINCT 'grupo' AS dimension, grupo AS name, NULL AS parent, NULL AS grandparent FROM fleet_raw WHERE grupo IS NOT NULL
UNION ALL SELECT DISTINCT 'color', color, NULL, NULL FROM fleet_raw WHERE color IS NOT NULL
UNION ALL SELECT DISTINCT 'aseguradora', aseguradora, NULL, NULL FROM fleet_raw WHERE aseguradora IS NOT NULL
UNION ALL SELECT DISTINCT 'moneda', moneda, NULL, NULL FROM fleet_raw WHERE moneda IS NOT NULL
UNION ALL SELECT DISTINCT 'marca', marca, grupo, NULL FROM fleet_raw WHERE marca IS NOT NULL AND grupo IS NOT NULL
UNION ALL SELECT DISTINCT 'modelo', modelo, marca, grupo FROM fleet_raw
  WHERE modelo IS NOT NULL AND marca IS NOT NULL AND grupo IS NOT NULL
"""


def fleet_cars(spark: SparkSession, folder: str) -> DataFrame:
    """The car table of the fleet model."""
    return cars(_raw(spark, folder))


CARS_SQL = """
SELECT matricula, max(fecha_compra) AS fecha_compra, max(kms_totales) AS n_km_total, max(color) AS color,
  max(CASE WHEN modelo IS NOT NULL AND marca IS NOT NULL AND grupo IS NOT NULL THEN {'modelo': modelo, 'marca': marca, 'grupo': grupo} END).modelo AS modelo,
  max(CASE WHEN modelo IS NOT NULL AND marca IS NOT NULL AND grupo IS NOT NULL THEN {'modelo': modelo, 'marca': marca, 'grupo': grupo} END).marca AS marca,
  max(CASE WHEN modelo IS NOT NULL AND marca IS NOT NULL AND grupo IS NOT NULL THEN {'modelo': modelo, 'marca': marca, 'grupo': grupo} END).grupo AS grupo
FROM fleet_raw WHERE matricula IS NOT NULL GROUP BY matricula
"""


def fleet_policies(spark: SparkSession, folder: str) -> DataFrame:
    """The insurance policy table of the fleet model."""
    return policies(_raw(spark, folder))


POLICIES_SQL = """
SELECT n_poliza, max(matricula) AS matricula, max(aseguradora) AS aseguradora, max(fecha_alta_seguro) AS fecha_alta
FROM fleet_raw WHERE n_poliza IS NOT NULL GROUP BY n_poliza
"""


def fleet_services(spark: SparkSession, folder: str) -> DataFrame:
    """The service-visit table of the fleet model."""
    return services(_raw(spark, folder))


SERVICES_SQL = """
SELECT DISTINCT matricula, fecha_revision, kms_revision AS km_revision, importe_revision::DOUBLE AS importe, moneda
FROM fleet_raw WHERE matricula IS NOT NULL
"""


def policy_report(policy: DataFrame, car: DataFrame) -> DataFrame:
    """Every policy with its car's model, brand, group and colour; incomplete policies are left out."""
    complete_car = car.where(
        F.col("modelo").isNotNull() & F.col("marca").isNotNull() & F.col("grupo").isNotNull() & F.col("color").isNotNull()
    )
    return (
        policy.where(F.col("matricula").isNotNull() & F.col("aseguradora").isNotNull())
        .join(complete_car, "matricula")
        .select("modelo", "marca", "grupo", "fecha_compra", "matricula", "color", "n_km_total", "n_poliza", "aseguradora")
    )


def fleet_policy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete policy with its car's model, brand, group, colour and insurer."""
    raw = _raw(spark, folder)
    return policy_report(policies(raw), cars(raw))


POLICY_REPORT_SQL = f"""
WITH c AS ({CARS_SQL}), p AS ({POLICIES_SQL})
SELECT c.modelo, c.marca, c.grupo, c.fecha_compra, c.matricula, c.color, c.n_km_total, p.n_poliza, p.aseguradora
FROM p JOIN c ON c.matricula = p.matricula
WHERE c.modelo IS NOT NULL AND c.marca IS NOT NULL AND c.grupo IS NOT NULL AND c.color IS NOT NULL
  AND p.aseguradora IS NOT NULL
"""


def key_violations(raw: DataFrame, entity: str, key: F.Column, attributes: list[str]) -> DataFrame:
    """NULL keys and keys whose rows disagree on the attributes (NULL counts as a value)."""
    keyed = raw.select(key.alias("key_value"), *attributes)
    nulls = keyed.where(F.col("key_value").isNull()).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 0)
    nulls = nulls.select(
        F.lit(entity).alias("entity"), F.lit("null_key").alias("problem"), F.lit(None).cast("string").alias("key_value"), "rows"
    )
    per_tuple = (
        keyed.where(F.col("key_value").isNotNull())
        .groupBy("key_value", *attributes)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    conflicts = (
        per_tuple.groupBy("key_value")
        .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("__tuples"))
        .where(F.col("__tuples") > 1)
        .select(F.lit(entity).alias("entity"), F.lit("conflict").alias("problem"), "key_value", "rows")
    )
    return nulls.unionByName(conflicts)


def fleet_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and conflicting natural keys of cars and policies in the flat export."""
    raw = _raw(spark, folder)
    return key_violations(raw, "car", F.col("matricula"), CAR_ATTRIBUTES).unionByName(
        key_violations(raw, "policy", F.col("n_poliza").cast("string"), POLICY_ATTRIBUTES)
    )


KEY_VIOLATIONS_SQL = """
SELECT 'car' AS entity, 'null_key' AS problem, NULL::VARCHAR AS key_value, count(*) AS rows
FROM fleet_raw WHERE matricula IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'car', 'conflict', matricula, count(*) FROM fleet_raw WHERE matricula IS NOT NULL GROUP BY matricula
HAVING count(DISTINCT (fecha_compra, kms_totales, color, modelo, marca, grupo)) > 1
UNION ALL
SELECT 'policy', 'null_key', NULL, count(*) FROM fleet_raw WHERE n_poliza IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'policy', 'conflict', n_poliza::VARCHAR, count(*) FROM fleet_raw WHERE n_poliza IS NOT NULL GROUP BY n_poliza
HAVING count(DISTINCT (matricula, aseguradora, fecha_alta_seguro)) > 1
"""


def fleet_service_cost_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Service count and cost statistics per currency (no conversion)."""
    return services(_raw(spark, folder)).groupBy("moneda").agg(
        F.count(F.lit(1)).alias("services"),
        F.count("importe").alias("priced"),
        F.avg("importe").alias("mean_importe"),
        F.min("importe").alias("min_importe"),
        F.max("importe").alias("max_importe"),
    )


SERVICE_COST_SQL = f"""
SELECT moneda, count(*) AS services, count(importe) AS priced, avg(importe) AS mean_importe,
  min(importe) AS min_importe, max(importe) AS max_importe FROM ({SERVICES_SQL}) GROUP BY moneda
"""


def fleet_service_cost_by_car(spark: SparkSession, folder: str) -> DataFrame:
    """Service count, total and mean cost per car and currency, with the car's brand and group."""
    raw = _raw(spark, folder)
    per_car = services(raw).groupBy("matricula", "moneda").agg(
        F.count(F.lit(1)).alias("services"),
        F.count("importe").alias("priced"),
        F.sum("importe").alias("total_importe"),
        F.avg("importe").alias("mean_importe"),
    )
    return per_car.join(cars(raw).select("matricula", "marca", "grupo"), "matricula", "left").select(
        "matricula", "moneda", "marca", "grupo", "services", "priced", "total_importe", "mean_importe"
    )


SERVICE_COST_BY_CAR_SQL = f"""
WITH c AS ({CARS_SQL}), s AS ({SERVICES_SQL})
SELECT s.matricula, s.moneda, any_value(c.marca) AS marca, any_value(c.grupo) AS grupo, count(*) AS services,
  count(importe) AS priced, sum(importe) AS total_importe, avg(importe) AS mean_importe
FROM s LEFT JOIN c ON c.matricula = s.matricula GROUP BY s.matricula, s.moneda
"""


# ---------------------------------------------------------------- normalised model


def _check_primary_key(df: DataFrame, table: str, key: str) -> int:
    """Raise if the key is NULL or repeated; return the table's row count from the same pass."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    row = per_key.agg(
        F.sum("n").alias("rows"), F.count_if(F.col(key).isNull() | (F.col("n") > 1)).alias("bad")
    ).collect()[0]
    if row["bad"]:
        raise ValueError(f"primary key {table}.{key} is NULL or repeated")
    return int(row["rows"] or 0)


def _check_foreign_key(child: DataFrame, table: str, column: str, parent: DataFrame, parent_key: str) -> None:
    orphans = child.where(F.col(column).isNotNull()).join(
        parent.select(F.col(parent_key).alias(column)), column, "left_anti"
    ).limit(1)
    if orphans.count():
        raise ValueError(f"foreign key {table}.{column} does not resolve")


def normalize(raw: DataFrame, namespace: str = "fleet") -> DataFrame:
    """Write the nine tables of the fleet model, parents first, with keys checked.

    Children refer to parents by generated id (cars and their children by
    plate).  Each table is written and read back before its children are
    built, so the checks and later joins run on stored data.  Returns one
    row per table with its row count.
    """
    spark = raw.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    dims = replace_table(dimensions(raw), f"`{namespace}`.`_dimension_members`")
    written: dict[str, DataFrame] = {}
    sizes: dict[str, int] = {}

    def store(name: str, df: DataFrame, key: str) -> DataFrame:
        table = replace_table(df, f"`{namespace}`.`{name}`")
        sizes[name] = _check_primary_key(table, name, key)
        written[name] = table
        return table

    def dim(name: str) -> DataFrame:
        return dims.where(F.col("dimension") == name)

    grupo = store("grupo", dim("grupo").select("id", F.col("name").alias("nombre")), "id")
    marca_src = dim("marca").join(
        grupo.select(F.col("id").alias("id_grupo"), F.col("nombre").alias("parent")), "parent", "left"
    )
    marca = store("marca", marca_src.select("id", F.col("name").alias("nombre"), "id_grupo"), "id")
    _check_foreign_key(marca, "marca", "id_grupo", grupo, "id")
    brand_keys = dim("marca").select(F.col("id").alias("id_marca"), F.col("name").alias("parent"), F.col("parent").alias("grandparent"))
    modelo_src = dim("modelo").join(brand_keys, ["parent", "grandparent"], "left")
    modelo = store("modelo", modelo_src.select("id", F.col("name").alias("nombre"), "id_marca"), "id")
    _check_foreign_key(modelo, "modelo", "id_marca", marca, "id")
    for flat in ("color", "aseguradora", "moneda"):
        store(flat, dim(flat).select("id", F.col("name").alias("nombre")), "id")

    car = cars(raw)
    model_keys = dim("modelo").select(
        F.col("id").alias("id_modelo"), F.col("name").alias("modelo"), F.col("parent").alias("marca"), F.col("grandparent").alias("grupo")
    )
    colour_keys = written["color"].select(F.col("id").alias("id_color"), F.col("nombre").alias("color"))
    coche_src = car.join(model_keys, ["modelo", "marca", "grupo"], "left").join(colour_keys, "color", "left")
    coche = store(
        "coche", coche_src.select("matricula", "n_km_total", "id_color", "fecha_compra", "id_modelo"), "matricula"
    )
    _check_foreign_key(coche, "coche", "id_modelo", modelo, "id")
    _check_foreign_key(coche, "coche", "id_color", written["color"], "id")

    insurer_keys = written["aseguradora"].select(F.col("id").alias("id_aseguradora"), F.col("nombre").alias("aseguradora"))
    seguro_src = policies(raw).join(insurer_keys, "aseguradora", "left")
    seguro = store(
        "seguro",
        seguro_src.select(F.col("n_poliza").alias("id"), "matricula", "id_aseguradora", "n_poliza", "fecha_alta"),
        "id",
    )
    _check_foreign_key(seguro, "seguro", "matricula", coche, "matricula")
    _check_foreign_key(seguro, "seguro", "id_aseguradora", written["aseguradora"], "id")

    currency_keys = written["moneda"].select(F.col("id").alias("id_moneda"), F.col("nombre").alias("moneda"))
    service_rows = global_row_number(
        services(raw), ["matricula", "fecha_revision", "km_revision", "importe", "moneda"], name="id"
    )
    revision_src = service_rows.join(currency_keys, "moneda", "left")
    revision = store(
        "revision",
        revision_src.select("id", "fecha_revision", F.col("matricula").alias("id_coche"), "km_revision", "importe", "id_moneda"),
        "id",
    )
    _check_foreign_key(revision, "revision", "id_coche", coche, "matricula")
    _check_foreign_key(revision, "revision", "id_moneda", written["moneda"], "id")

    order = ["grupo", "marca", "modelo", "color", "aseguradora", "moneda", "coche", "seguro", "revision"]
    return spark.createDataFrame([(name, sizes[name]) for name in order], "table_name string, row_count bigint")


def fleet_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nine normalised fleet tables and report their sizes."""
    return normalize(_raw(spark, folder))


NORMALIZE_SQL = f"""
WITH d AS ({DIMENSIONS_SQL})
SELECT dimension AS table_name, count(*) AS row_count FROM d GROUP BY dimension
UNION ALL SELECT 'coche', count(DISTINCT matricula) FROM fleet_raw
UNION ALL SELECT 'seguro', count(DISTINCT n_poliza) FROM fleet_raw
UNION ALL SELECT 'revision', count(*) FROM ({SERVICES_SQL})
"""


# ---------------------------------------------------------------- keyed merge


def resolve_by_key(batch: DataFrame, keys: list[str], order: list[F.Column]) -> DataFrame:
    """One row per key (NULL keys equal to each other): the first row in ``order``."""
    return keep_first(batch, keys, order)


SERVICE_KEY = ["matricula", "fecha_revision", "km_revision"]


def service_resolution() -> list[F.Column]:
    """Among rows of one service key: the largest cost, then the smallest currency (NULL last)."""
    return [F.col("importe").desc_nulls_last(), F.col("moneda").asc_nulls_last()]


def load_services(batch: DataFrame, table: str) -> DataFrame:
    """Write the first batch of services, one row per service key."""
    return create_keyed(resolve_by_key(batch, SERVICE_KEY, service_resolution()), table, SERVICE_KEY)


def merge_services(batch: DataFrame, table: str) -> DataFrame:
    """Merge a later batch of services into ``table`` by service key."""
    return merge_keyed(resolve_by_key(batch, SERVICE_KEY, service_resolution()), table, SERVICE_KEY)


def service_batch(raw: DataFrame) -> DataFrame:
    """Services of a raw export in the stored column layout (rows with plate and date only)."""
    return raw.where(F.col("matricula").isNotNull() & F.col("fecha_revision").isNotNull()).select(
        "matricula",
        "fecha_revision",
        F.col("kms_revision").alias("km_revision"),
        F.col("importe_revision").cast("double").alias("importe"),
        "moneda",
    )
