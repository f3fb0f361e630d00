-- uses: _features
SELECT * FROM features
