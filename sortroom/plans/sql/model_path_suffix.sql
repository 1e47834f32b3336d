SELECT DISTINCT save_id, string_split(output_dir, 'modelfiles')[2] AS model_path,
       model_path IS NULL AS rejected,
       strftime(make_timestamp(epoch_us(saved_at)), '%Y-%m-%d %H:%M:%S') AS saved_text
FROM model_saves
