"""Persona job: compute member coordinates from their most-visited pages, without building the full feature table."""

from pyspark.sql import Column, DataFrame

from holdfast.operators.encoders import TextEncoder
from holdfast.operators.pages import PageCatalog, member_favorites
from holdfast.operators.personas import fit_personas, with_personas
from holdfast.sources.files import write_json
from holdfast.sources.tables import write_table
from holdfast.sources.workspace import materialize


def run_personas(
    members: DataFrame,
    visits: DataFrame,
    encoder: TextEncoder,
    is_training: Column,
    output_dir: str,
) -> DataFrame:
    """Write and return `personas` for members with a favorite page, and save the fitted axes to `persona_axes.json`."""
    catalog = PageCatalog.build(
        visits,
        lambda pages: encoder.encode(pages, "page_text").select(
            "page_key", "page_order", "embedding"
        ),
    )
    joined_df = members.join(member_favorites(visits, catalog), "member_id")
    favorites = materialize(
        joined_df.select("member_id", "page_order", is_training.alias("is_training")),
        "favorites",
    )
    axes = fit_personas(favorites.filter("is_training"), catalog)
    write_json(
        members.sparkSession, f"{output_dir}/persona_axes.json", axes.to_document()
    )
    return write_table(
        with_personas(favorites.drop("is_training"), catalog, axes),
        output_dir,
        "personas",
    )
