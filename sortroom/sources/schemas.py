"""Input table schemas. Each table's first column is its id."""

BEAMS_TYPE = (
    "array<struct<score:double,"
    "ents:array<struct<ent_text:string,label:string>>,"
    "locs:array<struct<start_pos:int,end_pos:int,label:string>>>>"
)

SCHEMAS = {
    "use_cases": "use_case_id bigint, application_id bigint",
    "training_examples": """
        example_id bigint, sentence string, entities string, use_case_id bigint, created timestamp
    """,
    "entity_catalog": """
        entity_id bigint, entity_name string, status boolean, created timestamp, updated timestamp,
        use_case_id bigint, user_id bigint
    """,
    "model_registry": """
        model_id bigint, model_name string, description string, threshold double,
        precision_percentage double, efficiency double, recall_percentage double,
        model_version decimal(10,1), status boolean, created timestamp, updated timestamp,
        use_case_id bigint, model_path string, evaluation_score string, model_matrix string,
        model_summary string
    """,
    "predicted_docs": f"""
        prediction_id bigint, model_id bigint, example_id bigint, sentence string, beams {BEAMS_TYPE}
    """,
    "model_saves": """
        save_id bigint, saved_at timestamp, use_case_id bigint, model_name string,
        output_dir string, threshold double, precision_percentage double, efficiency double,
        recall_percentage double, evaluation_score string, model_matrix string, model_summary string
    """,
    "inbox_mails": """
        mail_id bigint, application_id bigint, body string, sent_at timestamp, received_at timestamp
    """,
    "training_csv": "record_id bigint, application_id bigint, csv_text string",
    "catalog_csv": "record_id bigint, csv_text string",
    "build_requests": """
        build_id bigint, use_case_id bigint, application_id bigint,
        models array<struct<model_name:string,enabled:boolean>>
    """,
    "word_vectors": "entry_id bigint, base_model string, word string, vector array<float>",
}

# Header columns for the two CSV export formats.
TRAINING_CSV_FIELDS = ("id", "sentence", "entities", "use_case_id")
CATALOG_CSV_FIELDS = (
    "id",
    "name",
    "status",
    "created",
    "updated",
    "use_case_id",
    "user_id",
)
