"""Object-store settings (the connector itself needs a store and its jar, absent here)."""

from emberlake.sources.object_store import s3a_settings


def test_s3a_settings_for_a_self_hosted_store():
    # Made-up endpoint and keys for the test.
    s = s3a_settings("http://object-store.local:9000", "made-up-key", "made-up-secret")
    assert s["spark.hadoop.fs.s3a.endpoint"] == "http://object-store.local:9000"
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert s["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert s["spark.hadoop.fs.s3a.access.key"] == "made-up-key"
    assert all(k.startswith("spark.hadoop.fs.s3a.") for k in s)
