"""Column expressions for strictly parsing JSON into variants and validating variants against a JSON Schema."""

import json
import operator
from collections.abc import Mapping
from decimal import Decimal
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliograph.functions.values import let, coalesce_empty_array

# Maps each JSON type to a regex matching the prefix of Spark's variant type name.
_TYPE_PATTERNS = {
    "null": "^VOID",
    "boolean": "^BOOLEAN",
    "string": "^STRING",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "array": "^ARRAY",
    "object": "^OBJECT",
}

# Maps each range or size keyword to the JSON type it applies to and the comparison a valid value must satisfy.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
    "minProperties": ("object", operator.ge),
    "maxProperties": ("object", operator.le),
}
_ANNOTATIONS = {
    *[
        "$comment",
        "$defs",
        "$schema",
        "default",
        "definitions",
        "deprecated",
        "description",
        "discriminator",
    ],
    *["examples", "format", "readOnly", "title", "writeOnly"],
}
_KEYWORDS = {
    *[
        "type",
        "enum",
        "const",
        "pattern",
        "multipleOf",
        "allOf",
        "anyOf",
        "oneOf",
        "not",
        *_LIMITS,
    ],
    *[
        "items",
        "prefixItems",
        "uniqueItems",
        "properties",
        "required",
        "additionalProperties",
    ],
}

Schema = Mapping | bool


def strict_variant(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value with no duplicate keys.

    `to_json` serializes a variant in canonical form: sorted keys, no whitespace, and normalized numbers and escapes.
    """
    # The parser ignores trailing content, so force it to read through to a sentinel that the text cannot contain.
    sentinel = F.md5(text)
    parsed = _cast_variant(
        F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
        ),
        "array<variant>",
    )
    return let(
        parsed,
        lambda pair: F.when(
            _cast_variant(F.get(pair, 1), "string") == sentinel, F.get(pair, 0)
        ),
    )


def violations(value: Column, schema: Schema) -> Column:
    """Return a variant's schema violations as an array like ['$.limit: maximum']. SQL null has no violations.

    Raises ValueError for unsupported keywords, so that no constraint is silently skipped, and for any `$ref` that is
    external, unresolvable or recursive.
    """
    return _validate_value(value, _inline_refs(schema, schema), "$")


def _inline_refs(
    schema: Schema, root: Schema, ref_stack: tuple[str, ...] = ()
) -> Schema:
    """Return an equivalent schema with each `$ref` target inlined as an additional `allOf` entry."""
    if isinstance(schema, bool):
        return schema

    def resolve(subschema: Schema) -> Schema:
        return _inline_refs(subschema, root, ref_stack)

    resolved = dict(schema)
    for keyword, value in schema.items():
        if keyword in ("items", "additionalProperties", "not"):
            resolved[keyword] = resolve(value)
        elif keyword in ("allOf", "anyOf", "oneOf", "prefixItems"):
            resolved[keyword] = list(map(resolve, value))
        elif keyword == "properties":
            resolved[keyword] = {
                name: resolve(subschema) for name, subschema in value.items()
            }
    if (reference := resolved.pop("$ref", None)) is None:
        return resolved
    if reference in ref_stack:
        raise ValueError(f"The reference {reference} is recursive.")
    target = _inline_refs(_resolve_ref(root, reference), root, (*ref_stack, reference))
    return resolved | {"allOf": [*resolved.get("allOf", []), target]}


def _resolve_ref(root: Schema, reference: str) -> Schema:
    document, *segments = reference.split("/")
    target = root if document == "#" else None
    for segment in segments:
        name = unquote(segment).replace("~1", "/").replace("~0", "~")
        target = target.get(name) if isinstance(target, Mapping) else None
    if not isinstance(target, Schema):
        raise ValueError(
            f"The reference {reference} names no definition in this schema."
        )
    return target


def _validate_value(value: Column, schema: Schema, path: str) -> Column:
    if isinstance(schema, bool):
        return _report(value.isNotNull() & F.lit(not schema), f"{path}: not allowed")
    if unsupported := set(schema) - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"Unsupported keywords at {path}: {sorted(unsupported)}")

    def validate(instance: Column) -> Column:
        errors = [
            _report(~is_valid, f"{path}: {keyword}")
            for keyword, is_valid in _keyword_checks(instance, schema, path).items()
        ]
        errors += [
            _validate_value(instance, subschema, path)
            for subschema in schema.get("allOf", [])
        ]
        if schema.keys() & {"items", "prefixItems"}:
            errors.append(
                let(
                    _cast_variant(instance, "array<variant>"),
                    lambda elements: _validate_array(elements, schema, path),
                )
            )
        if schema.keys() & {"properties", "required", "additionalProperties"}:
            errors.append(
                let(
                    _cast_variant(instance, "map<string,variant>"),
                    lambda members: _validate_object(members, schema, path),
                )
            )
        return coalesce_empty_array(
            F.when(
                instance.isNotNull(),
                F.array_distinct(F.concat(_report(F.lit(False), ""), *errors)),
            )
        )

    return let(value, validate)


def _keyword_checks(value: Column, schema: Mapping, path: str) -> dict[str, Column]:
    """Build a check for each keyword on the value itself: true if valid, false if invalid, null if not applicable."""
    text = F.when(_has_type(value, "string"), _cast_variant(value, "string"))
    number = F.when(_has_type(value, "number"), _cast_variant(value, "double"))
    elements = _cast_variant(value, "array<variant>")
    measures = {
        "number": number,
        "string": F.length(text),
        "array": F.array_size(elements),
        "object": F.array_size(F.map_keys(_cast_variant(value, "map<string,variant>"))),
    }
    checks = {
        keyword: op(measures[kind], schema[keyword])
        for keyword, (kind, op) in _LIMITS.items()
        if keyword in schema
    }
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks["type"] = F.array_max(
            F.array([_has_type(value, json_type) for json_type in json_types])
        )
    if "enum" in schema:
        checks["enum"] = _canonical_json(value).isin(
            [_canonical_json(_variant_literal(choice)) for choice in schema["enum"]]
        )
    if "const" in schema:
        checks["const"] = _canonical_json(value) == _canonical_json(
            _variant_literal(schema["const"])
        )
    if "pattern" in schema:
        checks["pattern"] = text.rlike(schema["pattern"])
    if "multipleOf" in schema:
        # Use decimal arithmetic: in floating point, 0.3 is not a multiple of 0.1.
        remainder = F.when(
            number.isNotNull(), _cast_variant(value, "decimal(38,18)")
        ) % F.lit(Decimal(str(schema["multipleOf"])))
        checks["multipleOf"] = F.coalesce(
            remainder == 0, number % schema["multipleOf"] == 0
        )
    if schema.get("uniqueItems"):
        canonical_items = F.transform(
            elements, lambda element: _canonical_json(_coalesce_json_null(element))
        )
        checks["uniqueItems"] = (
            F.array_size(F.array_distinct(canonical_items)) == measures["array"]
        )

    def count_matches(subschemas: list[Schema]) -> Column:
        return sum(
            (
                (F.size(_validate_value(value, subschema, path)) == 0).cast("int")
                for subschema in subschemas
            ),
            F.lit(0),
        )

    if "anyOf" in schema:
        checks["anyOf"] = count_matches(schema["anyOf"]) > 0
    if "oneOf" in schema:
        checks["oneOf"] = count_matches(schema["oneOf"]) == 1
    if "not" in schema:
        checks["not"] = count_matches([schema["not"]]) == 0
    return checks


def _validate_array(elements: Column, schema: Mapping, path: str) -> Column:
    prefix_items = schema.get("prefixItems", [])
    size = F.array_size(elements)
    errors = [
        _validate_value(
            F.when(size > idx, _coalesce_json_null(F.get(elements, idx))),
            subschema,
            f"{path}[{idx}]",
        )
        for idx, subschema in enumerate(prefix_items)
    ]
    return F.concat(
        *errors,
        _validate_each(
            F.slice(elements, len(prefix_items) + 1, size),
            schema.get("items", True),
            f"{path}[]",
        ),
    )


def _validate_object(members: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    required = schema.get("required", [])
    additional_values = F.map_values(
        F.map_filter(members, lambda name, _: ~name.isin(list(properties)))
    )
    errors = [
        _report(~F.map_contains_key(members, name), f"{path}.{name}: required")
        for name in required
    ]
    for name, subschema in properties.items():
        member = F.when(
            F.map_contains_key(members, name), _coalesce_json_null(members[name])
        )
        errors.append(_validate_value(member, subschema, f"{path}.{name}"))
    return F.concat(
        *errors,
        _validate_each(
            additional_values, schema.get("additionalProperties", True), f"{path}.*"
        ),
    )


def _validate_each(elements: Column, schema: Schema, path: str) -> Column:
    return F.flatten(
        F.transform(
            coalesce_empty_array(elements),
            lambda element: _validate_value(_coalesce_json_null(element), schema, path),
        )
    )


def _has_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return _has_type(value, "number") & (_cast_variant(value, "double") % 1 == 0)
    return F.schema_of_variant(value).rlike(_TYPE_PATTERNS[json_type])


def _coalesce_json_null(element: Column) -> Column:
    """Replace SQL null with JSON null, so that a null array element or object member is not treated as missing."""
    return F.coalesce(element, _variant_literal(None))


def _variant_literal(constant: object) -> Column:
    return F.parse_json(F.lit(json.dumps(constant)))


def _canonical_json(value: Column) -> Column:
    """Serialize a variant to canonical JSON for equality checks. 1e0 and 1 serialize identically."""
    return F.regexp_replace(F.to_json(value), r"\.0\z", "")


def _cast_variant(value: Column, spark_type: str) -> Column:
    return F.try_variant_get(value, "$", spark_type)


def _report(is_invalid: Column, message: str) -> Column:
    return F.when(is_invalid, F.array(F.lit(message))).otherwise(F.array())
