SELECT * FROM {{detect_stream_cleaned}}
