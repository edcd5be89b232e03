SELECT * FROM {dated_headers} WHERE ambiente <> '2'
