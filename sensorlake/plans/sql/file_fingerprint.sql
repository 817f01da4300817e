-- Size in bytes and SHA-256 of every landed file.
SELECT path, octet_length(content) AS bytes, sha256(content) AS sha256 FROM landed_files
