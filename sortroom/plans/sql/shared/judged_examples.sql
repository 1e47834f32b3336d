-- Every example with its parsed spans and the reason, if any, why it is not sound.
WITH grammar AS (
    SELECT $$([0-9]+)[ \t-\r]*,[ \t-\r]*([0-9]+)[ \t-\r]*,[ \t-\r]*$$
           || $$('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")$$ AS vals,
           '[ \t-\r]*' AS gap,
           gap || vals || gap || ',?' || gap AS inside,
           '(?:\(' || inside || '\)|\[' || inside || '\])' || gap AS triple,
           gap || '\[' || gap || '(?:' || triple || '(?:,' || gap || triple || ')*,?)?'
           || gap || '\]' || gap AS whole
), parsed AS (
    SELECT e.*,
           CASE WHEN regexp_full_match(entities, whole, 's') THEN list_transform(
               list_zip(regexp_extract_all(entities, vals, 1, 's'),
                        regexp_extract_all(entities, vals, 2, 's'),
                        regexp_extract_all(entities, vals, 3, 's')),
               lambda t: {start_pos: t[1]::DOUBLE, end_pos: t[2]::DOUBLE,
                          label: regexp_replace(t[3][2:-2], '\\(.)', '\1', 'gs')}
           ) END AS spans
    FROM training_examples e, grammar
)
SELECT *, CASE
    WHEN use_case_id IS NULL THEN 'no_use_case'
    WHEN sentence IS NULL THEN 'no_sentence'
    WHEN spans IS NULL THEN 'bad_literal'
    WHEN len([s FOR s IN spans IF s.start_pos >= s.end_pos OR s.end_pos > length(sentence)]) > 0
        THEN 'bad_offsets'
    WHEN len([s FOR s IN spans IF s.label = 'others']) > 0 THEN 'reserved_label'
END AS reject_reason
FROM parsed
