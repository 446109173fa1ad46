"""End-to-end jobs, each a function ``(spark, data_dir) -> DataFrame``.

* ``graph_jobs``     - edge-list cleaning, degrees, thresholds, heavy-hitter triangles
* ``text_jobs``      - word counts, co-occurrence, JSON-lines extraction and schema
* ``tagging_jobs``   - tagged sentences, vocabularies, encoded datasets, tagger reports
* ``eval_jobs``      - logged logits and per-batch training logs
* ``face_jobs``      - facial-expression pictures and the stored emotion head
* ``sign_jobs``      - traffic-sign pictures and the stored sign head
* ``review_jobs``    - review sentiment datasets and classifier
* ``model_jobs``     - fitted heads: class-weighted emotion head, frequency tagger
* ``streaming_jobs`` - incremental versions that keep results current
"""
