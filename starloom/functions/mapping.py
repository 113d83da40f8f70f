"""Small static lookups implemented as map literals to avoid a join."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.model import Field, KnownCodes


def map_literal_values(
    column: str, mapping: Mapping[str, float | str], value_type: str
) -> Column:
    """Look up the column's value in `mapping`, returning null if there is no exact match."""
    lookup_map = F.from_json(
        F.lit(json.dumps(dict(mapping))), f"map<string,{value_type}>"
    )
    return F.try_element_at(lookup_map, column)


def fixed_id(field: Field, known_codes: KnownCodes) -> Column:
    """Return the registered ID of the field's code. Matching is case- and whitespace-sensitive."""
    return map_literal_values(
        field.name, known_codes.get(field.dimension.kind, {}), "bigint"
    )
