-- What any lossless copy of swatches holds, with the members of its structs as columns.
SELECT swatch_id, color, category, type,
       code IS NOT NULL AS has_code, code.hex AS hex, code.rgba AS rgba,
       other IS NOT NULL AS has_other, other.type AS other_type
FROM swatches
