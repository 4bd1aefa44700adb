FROM {{import_relation_parts}}
