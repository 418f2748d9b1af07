"""Prevents driver memory usage from growing with each step of a long-running job."""

from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def release_unused(spark: SparkSession) -> None:
    """Release memory freed by Arrow and the driver JVM back to the operating system.

    Planning and compiling many queries leaves freed off-heap memory that the C allocator retains and that counts
    towards a container's memory limit. This runs the equivalent of `jcmd System.trim_native_heap`, if supported.
    """
    pa.default_memory_pool().release_unused()
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(
        getattr(jvm, "java.lang.Object"), 4
    )
    arguments[0] = getattr(jvm, "javax.management.ObjectName")(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Use reflection on the interface: Py4J cannot call the implementing class, which its module does not export.
    methods = (
        getattr(jvm, "java.lang.Class")
        .forName("javax.management.MBeanServerConnection")
        .getMethods()
    )
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            getattr(
                jvm, "java.lang.management.ManagementFactory"
            ).getPlatformMBeanServer(),
            arguments,
        )
