-- Features as one struct of the other columns, label and weight beside it.
SELECT struct_pack(example_id := example_id, user_id := user_id, logged_at := logged_at,
                   ingested_at := ingested_at, query_tokens := query_tokens,
                   title_tokens := title_tokens, category := category, tag_ids := tag_ids,
                   dense := dense) AS features,
       label, weight
FROM train_examples
