"""Portal discovery jobs over ``catalog_lines``, ``portal_pages``, ``resource_probes`` and
``landed_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import discovery as D
from sensorlake.sources.portal import page_links
from sensorlake.session import checkpoint_root
from sensorlake.sources.tables import read_table


def _pages(spark, folder):
    return read_table(spark, folder, "portal_pages")


def _links(spark, folder, keep_empty_flag=False):
    return page_links(_pages(spark, folder), keep_empty_flag)


def _probes(spark, folder):
    return read_table(spark, folder, "resource_probes")


def _files(spark, folder):
    return read_table(spark, folder, "landed_files")


def _catalog(spark, folder):
    return D.catalog_urls(read_table(spark, folder, "catalog_lines"))


def resource_url_naming_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.url_naming(_probes(spark, folder))


def latest_resource_probe_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.latest_probe(_probes(spark, folder))


def broken_resource_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.broken_links(_links(spark, folder), D.latest_probe(_probes(spark, folder)))


def file_fingerprint_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.fingerprint(_files(spark, folder))


def duplicate_file_content_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.duplicate_content(_files(spark, folder))


def catalog_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    return _catalog(spark, folder)


def catalog_link_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which catalogue addresses are dead or were never checked."""
    return D.audit_catalog_links(read_table(spark, folder, "catalog_lines"), _pages(spark, folder), _probes(spark, folder))


def page_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return _links(spark, folder)


def page_resources_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.page_resources(spark, _catalog(spark, folder), _links(spark, folder, keep_empty_flag=True))


def _crawl(spark, folder, links=None):
    links = links if links is not None else _links(spark, folder)
    return D.crawl_reachable(spark, _pages(spark, folder), links)


def crawl_reachable_job(spark: SparkSession, folder: str) -> DataFrame:
    return _crawl(spark, folder)


def crawl_resources_job(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_root(spark)
    links = _links(spark, folder).checkpoint()
    return D.crawl_resources(_crawl(spark, folder, links), links).drop("visit_no")


def discover_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue links (or catalogue-page links when there are none) plus crawl findings."""
    checkpoint_root(spark)
    links = _links(spark, folder, keep_empty_flag=True).checkpoint()
    catalog = _catalog(spark, folder)
    plain_links = links.drop("href_empty")
    crawled = D.crawl_resources(_crawl(spark, folder, plain_links), plain_links)
    has_direct = not catalog.where(F.col("format").isin(*D.RESOURCE_FORMATS)).isEmpty()
    from_pages = None if has_direct else D.page_resources(spark, catalog, links)
    return D.merge_resources(catalog, from_pages, crawled)


def resources_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return discover_resources(spark, folder)


def portal_link_depth_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.link_depth(spark, _pages(spark, folder), _links(spark, folder))


def portal_unreachable_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    pages = _pages(spark, folder)
    return D.unreachable_pages(pages, D.link_depth(spark, pages, _links(spark, folder)))


def refresh_plan_job(spark: SparkSession, folder: str, overwrite: bool = False, ephemeral: bool = False,
                     skip_download: bool = False) -> DataFrame:
    plan = D.refresh_plan(discover_resources(spark, folder), D.latest_probe(_probes(spark, folder)),
                          _files(spark, folder), overwrite, ephemeral, skip_download)
    return plan.drop("file_name")
