SELECT 'unpack' AS stage, name FROM landed_files s
WHERE folder = 'compressed' AND split_part(name, '.', 1) NOT IN
  (SELECT split_part(name, '.', 1) FROM landed_files WHERE folder = 'raw')
UNION ALL
SELECT 'convert', name FROM landed_files s
WHERE folder = 'raw' AND split_part(name, '.', 1) NOT IN
  (SELECT split_part(name, '.', 1) FROM landed_files WHERE folder = 'interim')
