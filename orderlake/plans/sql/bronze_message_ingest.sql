SELECT * FROM @payload_decode
