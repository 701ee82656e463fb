from playledger.runtime import create_session


def start_session(warehouse_dir):
    """Start a local SparkSession in a time zone with daylight saving to expose time-zone-dependent behaviour."""
    settings = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, for which the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.playledger.stream.statePartitions": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(warehouse_dir),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = create_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark
