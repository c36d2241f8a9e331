"""Settings for keeping the stored copy in an S3-compatible object store.

Spark reads and writes ``s3a://`` paths through Hadoop's S3A connector; a store other than
AWS (a self-hosted one, for example) needs its endpoint, path-style access and keys. The
settings go on the session builder, so every executor sees them.
"""

from __future__ import annotations


def s3a_settings(endpoint: str, access_key: str, secret_key: str, path_style: bool = True,
                 ssl: bool | None = None) -> dict[str, str]:
    """``spark.hadoop.fs.s3a.*`` settings for an S3-compatible endpoint.

    Pass the result as ``extra`` to ``emberlake.session.build_session``; then any lake root
    may be an ``s3a://bucket/prefix`` URI. The S3A connector jar must be on the classpath.
    """
    if ssl is None:
        ssl = endpoint.startswith("https://")
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(ssl).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }
